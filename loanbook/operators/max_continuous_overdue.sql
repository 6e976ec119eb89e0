-- Longest single episode (kinds A, I, O; fee ignored) of each agreement and its ancestors.
WITH RECURSIVE p AS (SELECT max(move_date) AS d FROM balance_moves),
lin(agr_id, anc) AS (
  SELECT agr_id, agr_id FROM agreements
  UNION
  SELECT lin.agr_id, a.parent_id FROM lin JOIN agreements a ON a.agr_id = lin.anc WHERE a.parent_id IS NOT NULL),
ep AS (
  SELECT agr_id, part, kind, start_date,
         min(CASE WHEN amount = 0 THEN state_date END) AS zero_date, max(amount) AS top
  FROM overdue_history, p
  WHERE start_date <= p.d AND kind IN ('A', 'I', 'O')
  GROUP BY agr_id, part, kind, start_date),
len AS (
  SELECT agr_id, least(coalesce(zero_date, p.d), p.d) - start_date + 1 AS n
  FROM ep, p WHERE kind = 'A' OR top > 0.01)
SELECT a.agr_id, CAST(coalesce(max(len.n), 0) AS INTEGER) AS max_days
FROM agreements a
LEFT JOIN lin ON lin.agr_id = a.agr_id
LEFT JOIN len ON len.agr_id = lin.anc
GROUP BY a.agr_id
