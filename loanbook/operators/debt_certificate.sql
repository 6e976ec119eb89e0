-- Certificate total (sum of statement lines), purchased flag, sentence, feminine form and total text.
WITH s AS (__INCLUDE(debt_statement)__),
tot AS (SELECT agr_id, sum(amount) AS total FROM s GROUP BY agr_id),
x AS (
  SELECT a.agr_id, CAST(coalesce(tot.total, 0) AS DECIMAL(22,2)) AS total,
         (coalesce(a.is_cession, false) OR coalesce(a.index_code = 'цс', false)) AS purchased,
         coalesce(b.sex = 'F', false) AS feminine
  FROM agreements a LEFT JOIN tot ON tot.agr_id = a.agr_id LEFT JOIN borrowers b ON b.client_id = a.client_id)
SELECT agr_id, total, purchased,
       CAST(CASE WHEN total <> 0 AND NOT purchased THEN 1 WHEN total <> 0 THEN 2
                 WHEN NOT purchased THEN 3 ELSE 4 END AS INTEGER) AS sentence,
       feminine,
       CASE WHEN total <> 0 THEN CAST(total AS VARCHAR) END AS total_text
FROM x
