-- Overdue episodes: the largest amount at the earliest state date, closed once a zero row exists.
WITH h AS (SELECT DISTINCT * FROM overdue_history),
first_day AS (
  SELECT agr_id, part, kind, fee_id, start_date, min(state_date) AS d, bool_or(amount = 0) AS closed
  FROM h GROUP BY agr_id, part, kind, fee_id, start_date)
SELECT f.agr_id, f.part, f.kind, f.fee_id, f.start_date,
       (SELECT max(h.amount) FROM h
         WHERE h.agr_id = f.agr_id AND h.part = f.part AND h.kind = f.kind
           AND h.fee_id IS NOT DISTINCT FROM f.fee_id AND h.start_date = f.start_date
           AND h.state_date = f.d) AS first_amount,
       f.closed
FROM first_day f
