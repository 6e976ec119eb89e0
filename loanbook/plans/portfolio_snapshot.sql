-- Live agreements at the business date with principal, overdue principal, interest, overdue days and
-- pledged collateral value (latest valuation on or before the date, largest on a tie).
WITH od AS (SELECT agr_id, overdue_days FROM (__INCLUDE(overdue_days)__)),
p AS (SELECT max(move_date) AS d FROM balance_moves),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.balance_type, m.amount FROM balance_moves m, p WHERE m.move_date <= p.d),
b AS (
  SELECT agr_id,
         sum(CASE WHEN balance_type = 1 THEN amount ELSE 0 END) AS principal,
         sum(CASE WHEN balance_type = 5 THEN amount ELSE 0 END) AS overdue_principal,
         sum(CASE WHEN balance_type IN (6, 10, 101, 106) THEN amount ELSE 0 END) AS interest
  FROM mv GROUP BY agr_id),
vals AS (
  SELECT c.collateral_id, c.agr_id, x.value_date, x.amount
  FROM collateral c, p, (SELECT unnest(c.valuations) AS x)
  WHERE c.kind = 1 AND x.value_date <= p.d),
best AS (SELECT agr_id, amount, row_number() OVER (PARTITION BY collateral_id ORDER BY value_date DESC, amount DESC) AS rn
         FROM vals),
cv AS (SELECT agr_id, sum(amount) AS v FROM best WHERE rn = 1 GROUP BY agr_id)
SELECT p.d AS as_of, a.agr_id, a.branch_id, a.currency,
       CAST(coalesce(b.principal, 0) AS DECIMAL(22,2)) AS principal,
       CAST(coalesce(b.overdue_principal, 0) AS DECIMAL(22,2)) AS overdue_principal,
       CAST(coalesce(b.interest, 0) AS DECIMAL(22,2)) AS interest,
       CAST(coalesce(od.overdue_days, 0) AS INTEGER) AS overdue_days,
       CAST(coalesce(cv.v, 0) AS DECIMAL(22,2)) AS collateral_value
FROM agreements a CROSS JOIN p
LEFT JOIN b ON b.agr_id = a.agr_id LEFT JOIN od ON od.agr_id = a.agr_id LEFT JOIN cv ON cv.agr_id = a.agr_id
WHERE a.sign_date <= p.d AND (a.status = 2 OR (a.status = 3 AND a.close_date > p.d))
