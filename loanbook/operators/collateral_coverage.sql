-- Pledged collateral value over principal (types 1 and 5) for each live agreement at the business date.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.amount FROM balance_moves m, p
       WHERE m.move_date <= p.d AND m.balance_type IN (1, 5)),
pr AS (SELECT agr_id, sum(amount) AS principal FROM mv GROUP BY agr_id),
vals AS (
  SELECT c.collateral_id, c.agr_id, x.value_date, x.amount
  FROM collateral c, p, (SELECT unnest(c.valuations) AS x)
  WHERE c.kind = 1 AND x.value_date <= p.d),
best AS (
  SELECT agr_id, amount, row_number() OVER (PARTITION BY collateral_id ORDER BY value_date DESC, amount DESC) AS rn
  FROM vals),
cv AS (SELECT agr_id, sum(amount) AS v FROM best WHERE rn = 1 GROUP BY agr_id),
live AS (SELECT a.* FROM agreements a, p
         WHERE a.sign_date <= p.d AND (a.status = 2 OR (a.status = 3 AND a.close_date > p.d)))
SELECT l.agr_id,
       CAST(coalesce(pr.principal, 0) AS DECIMAL(22,2)) AS principal,
       CAST(coalesce(cv.v, 0) AS DECIMAL(22,2)) AS collateral_value,
       CASE WHEN coalesce(pr.principal, 0) > 0
            THEN CAST(coalesce(cv.v, 0) AS DOUBLE) / CAST(pr.principal AS DOUBLE) END AS coverage
FROM live l LEFT JOIN pr ON pr.agr_id = l.agr_id LEFT JOIN cv ON cv.agr_id = l.agr_id
