-- Discount type and rates from the latest DISCRATE row.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
t AS (SELECT * FROM (
  SELECT t.*, row_number() OVER (PARTITION BY agr_id ORDER BY term_date DESC, pct DESC NULLS LAST, int_value DESC NULLS LAST) rn
  FROM terms t, p WHERE term = 'DISCRATE' AND term_date <= p.d) WHERE rn = 1)
SELECT a.agr_id, t.int_value AS discount_type,
       CAST(CASE WHEN t.int_value = 2 THEN coalesce(t.pct, 0) ELSE 0 END AS DECIMAL(12,6)) AS premium_rate,
       CAST(CASE WHEN t.int_value = 1 THEN coalesce(t.pct, 0) ELSE 0 END AS DECIMAL(12,6)) AS discount_rate
FROM agreements a LEFT JOIN t ON t.agr_id = a.agr_id
