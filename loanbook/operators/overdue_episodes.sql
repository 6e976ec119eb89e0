-- Overdue episodes at the business date: closing date, open flag, largest and latest amounts.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
h AS (SELECT DISTINCT o.* FROM overdue_history o, p WHERE o.start_date <= p.d),
g AS (
  SELECT agr_id, part, kind, fee_id, start_date,
         min(CASE WHEN amount = 0 THEN state_date END) AS close_date,
         max(amount) AS max_amount, bool_or(is_acquired) AS acquired
  FROM h GROUP BY agr_id, part, kind, fee_id, start_date),
l AS (
  SELECT agr_id, part, kind, fee_id, start_date, amount,
         row_number() OVER (PARTITION BY agr_id, part, kind, fee_id, start_date
                            ORDER BY state_date DESC, amount DESC) AS rn
  FROM h, p WHERE h.state_date <= p.d)
SELECT g.agr_id, g.part, g.kind, g.fee_id, g.start_date, g.close_date,
       (g.close_date IS NULL OR g.close_date > p.d) AS open,
       CAST(g.max_amount AS DECIMAL(22,2)) AS max_amount,
       CAST(l.amount AS DECIMAL(22,2)) AS last_amount,
       coalesce(g.acquired, false) AS acquired
FROM g CROSS JOIN p
LEFT JOIN l ON l.rn = 1 AND l.agr_id = g.agr_id AND l.part = g.part AND l.kind = g.kind
           AND l.fee_id IS NOT DISTINCT FROM g.fee_id AND l.start_date = g.start_date
