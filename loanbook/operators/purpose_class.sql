-- Lending purpose class by purpose group.
SELECT agr_id, CASE purpose_group WHEN 5 THEN 'жилищная ссуда' WHEN 6 THEN 'ипотека'
  WHEN 9 THEN 'иные потребительские' WHEN 11 THEN 'автокредиты' END AS purpose_class
FROM agreements
