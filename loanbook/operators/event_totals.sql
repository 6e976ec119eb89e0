-- Event totals per agreement, type and subtype at the business date.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
ev AS (SELECT DISTINCT e.* FROM loan_events e, p WHERE e.event_date <= p.d)
SELECT agr_id, event_type, subtype, CAST(sum(amount) AS DECIMAL(22,2)) AS total
FROM ev GROUP BY agr_id, event_type, subtype
