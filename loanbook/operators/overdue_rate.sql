-- OVDRATE of the highest tranche with a movement up to the business date, as of that date.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
top AS (SELECT agr_id, max(part) AS part FROM balance_moves, p WHERE move_date <= p.d GROUP BY agr_id),
t AS (
  SELECT terms.agr_id, terms.part, terms.pct,
         row_number() OVER (PARTITION BY terms.agr_id, terms.part ORDER BY terms.term_date DESC, terms.pct DESC NULLS LAST) AS rn
  FROM terms, p WHERE terms.term = 'OVDRATE' AND terms.term_date <= p.d)
SELECT a.agr_id, CAST(t.pct AS DECIMAL(12,6)) AS overdue_rate
FROM agreements a
LEFT JOIN top ON top.agr_id = a.agr_id
LEFT JOIN t ON t.rn = 1 AND t.agr_id = top.agr_id AND t.part = top.part
