-- Base, overdue-day, floating and discount rates at the business date plus the fee loading.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
t AS (
  SELECT agr_id, term, pct FROM (
    SELECT t.agr_id, t.term, t.pct,
           row_number() OVER (PARTITION BY t.agr_id, t.term ORDER BY t.term_date DESC, t.pct DESC NULLS LAST) AS rn
    FROM terms t, p WHERE t.term IN ('BASE', 'OVERDAY', 'FLOAT', 'INTD') AND t.term_date <= p.d)
  WHERE rn = 1),
w AS (
  SELECT agr_id,
         max(CASE WHEN term = 'BASE' THEN pct END) AS base,
         max(CASE WHEN term = 'OVERDAY' THEN pct END) AS overday,
         max(CASE WHEN term = 'FLOAT' THEN pct END) AS flt,
         max(CASE WHEN term = 'INTD' THEN pct END) AS intd
  FROM t GROUP BY agr_id),
l AS (__INCLUDE(fee_rate_loading)__)
SELECT a.agr_id,
       CAST(w.base AS DOUBLE) + CAST(w.overday AS DOUBLE) + CAST(w.flt AS DOUBLE) + CAST(w.intd AS DOUBLE)
         + l.fee_loading AS effective_rate
FROM agreements a LEFT JOIN w ON w.agr_id = a.agr_id LEFT JOIN l ON l.agr_id = a.agr_id
