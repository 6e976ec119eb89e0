-- Overdue principal spread over tranches, newest first, with a correlated sum of newer balances.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.part, m.balance_type, m.move_date, m.amount
       FROM balance_moves m, p WHERE m.move_date <= p.d AND m.balance_type IN (1, 5)),
parts AS (SELECT agr_id, part, greatest(sum(amount), 0) AS balance, min(move_date) AS first_date
          FROM mv WHERE balance_type = 1 GROUP BY agr_id, part),
tot AS (SELECT agr_id, greatest(sum(amount), 0) AS total FROM mv WHERE balance_type = 5 GROUP BY agr_id),
nw AS (
  SELECT a.agr_id, a.part, a.balance,
         coalesce((SELECT sum(b.balance) FROM parts b
                   WHERE b.agr_id = a.agr_id
                     AND (b.first_date > a.first_date OR (b.first_date = a.first_date AND b.part > a.part))), 0)
           AS newer
  FROM parts a)
SELECT nw.agr_id, nw.part, CAST(nw.balance AS DECIMAL(22,2)) AS balance,
       CAST(least(nw.balance, greatest(coalesce(tot.total, 0) - nw.newer, 0)) AS DECIMAL(22,2)) AS allocated
FROM nw LEFT JOIN tot ON tot.agr_id = nw.agr_id
