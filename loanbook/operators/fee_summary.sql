-- Fees of each agreement as 'name, period, [rate%, ]amount' in fee order, the amount summing this
-- month's regular fee dues (by period end), the rate shown with one to four decimals.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
fl AS (SELECT agr_id, unnest(fees) AS f, unnest(range(1, len(fees) + 1)) AS pos FROM agreements),
fee AS (
  SELECT * FROM (
    SELECT agr_id, f.fee_id AS fee_id, f.name AS name, f.period_code AS period_code, f.pct AS pct,
           row_number() OVER (PARTITION BY agr_id, f.fee_id ORDER BY pos) AS rn
    FROM fl)
  WHERE rn = 1),
cr AS (
  SELECT agr_id, fee_id, pct FROM (
    SELECT t.agr_id, t.fee_id, t.pct,
           row_number() OVER (PARTITION BY t.agr_id, t.fee_id ORDER BY t.term_date DESC, t.pct DESC NULLS LAST) AS rn
    FROM terms t, p WHERE t.term = 'COMMRATE' AND t.term_date <= p.d)
  WHERE rn = 1),
mt AS (
  SELECT agr_id, fee_id, sum(total) AS v FROM dues, p
  WHERE item = 'FEE' AND row_type = 'R' AND date_trunc('month', to_date) = date_trunc('month', p.d)
  GROUP BY agr_id, fee_id),
items AS (
  SELECT fee.agr_id, fee.fee_id,
         coalesce(fee.name, '') || ', '
         || coalesce(CASE fee.period_code WHEN 0 THEN 'ежедневно' WHEN 1 THEN 'ежемесячно' WHEN 2 THEN 'ежеквартально'
                       WHEN 3 THEN 'раз в полгода' WHEN 4 THEN 'ежегодно' WHEN 5 THEN 'на системную дату'
                       WHEN 7 THEN 'на дату подписания' WHEN 8 THEN 'на дату окончания' WHEN 9 THEN 'разово' END, '')
         || ', '
         || CASE WHEN coalesce(cr.pct, fee.pct) IS NULL OR coalesce(cr.pct, fee.pct) = 0 THEN ''
                 ELSE regexp_replace(CAST(CAST(round(coalesce(cr.pct, fee.pct), 4) AS DECIMAL(20,4)) AS VARCHAR), '0{1,3}$', '')
                      || '%, ' END
         || coalesce(CAST(CAST(mt.v AS DECIMAL(22,2)) AS VARCHAR), '') AS t
  FROM fee
  LEFT JOIN cr ON cr.agr_id = fee.agr_id AND cr.fee_id IS NOT DISTINCT FROM fee.fee_id
  LEFT JOIN mt ON mt.agr_id = fee.agr_id AND mt.fee_id IS NOT DISTINCT FROM fee.fee_id)
SELECT agr_id, string_agg(t, '; ' ORDER BY fee_id) AS summary, CAST(count(*) AS INTEGER) AS n_fees
FROM items GROUP BY agr_id
