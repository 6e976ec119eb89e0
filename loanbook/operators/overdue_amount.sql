-- Open overdue amount (latest row up to the day after the business date, per episode) plus unpaid fines.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
r AS (
  SELECT agr_id, amount,
         row_number() OVER (PARTITION BY agr_id, part, kind, coalesce(fee_id, 0), start_date
                            ORDER BY state_date DESC, amount DESC) AS rn
  FROM overdue_history, p
  WHERE start_date <= p.d AND state_date <= p.d + 1),
od AS (SELECT agr_id, sum(amount) AS v FROM r WHERE rn = 1 AND amount > 0 GROUP BY agr_id),
fi AS (SELECT agr_id, sum(total - coalesce(paid, 0)) AS v FROM dues WHERE item = 'FINE' GROUP BY agr_id)
SELECT a.agr_id, CAST(coalesce(od.v, 0) + coalesce(fi.v, 0) AS DECIMAL(22,2)) AS overdue
FROM agreements a LEFT JOIN od ON od.agr_id = a.agr_id LEFT JOIN fi ON fi.agr_id = a.agr_id
