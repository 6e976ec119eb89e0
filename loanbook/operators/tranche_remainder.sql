-- Undrawn remainder of each credit line at the business date, tranche by tranche.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.part, m.balance_type, m.amount FROM balance_moves m, p
       WHERE m.move_date <= p.d AND m.balance_type IN (1, 5)),
t AS (SELECT l.agr_id, l.part, l.amount,
             (SELECT sum(amount) FROM mv WHERE mv.agr_id = l.agr_id AND mv.part = l.part) AS owed,
             (SELECT coalesce(sum(amount), 0) FROM mv
              WHERE mv.agr_id = l.agr_id AND mv.part = l.part AND balance_type = 1 AND amount > 0) AS drawn
      FROM (SELECT DISTINCT agr_id, part, amount FROM tranche_limits) l)
SELECT a.agr_id,
       CAST((SELECT sum(CASE WHEN coalesce(a.line_type, 0) IN (0, 2) THEN t.amount - t.owed
                             WHEN a.line_type IN (1, 3, 4) THEN t.amount - t.drawn END)
             FROM t WHERE t.agr_id = a.agr_id AND t.owed IS NOT NULL) AS DECIMAL(22,2)) AS remainder
FROM agreements a WHERE a.is_line
