-- Overdue principal per branch and month, from twelve months before the last month end through the
-- business date's month:
-- balance before the month, positive and negative movements in it, balance at its end.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
lme AS (SELECT CASE WHEN last_day(d) = d THEN d ELSE CAST(date_trunc('month', d) - INTERVAL 1 DAY AS DATE) END AS l,
               CAST(date_trunc('month', d) AS DATE) AS hi FROM p),
r AS (SELECT CAST(date_trunc('month', CAST(l - to_months(11) AS DATE)) AS DATE) AS lo, hi FROM lme),
months AS (SELECT CAST(unnest(generate_series(r.lo, r.hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM r),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.move_date, m.amount FROM balance_moves m, r
       WHERE m.balance_type = 5 AND m.move_date <= last_day(r.hi)),
br AS (SELECT DISTINCT branch_id FROM agreements)
SELECT br.branch_id, months.month,
       CAST(coalesce(sum(CASE WHEN mv.move_date < months.month THEN mv.amount END), 0) AS DECIMAL(22,2)) AS opening,
       CAST(coalesce(sum(CASE WHEN date_trunc('month', mv.move_date) = months.month AND mv.amount > 0 THEN mv.amount END), 0)
            AS DECIMAL(22,2)) AS increase,
       CAST(coalesce(sum(CASE WHEN date_trunc('month', mv.move_date) = months.month AND mv.amount < 0 THEN -mv.amount END), 0)
            AS DECIMAL(22,2)) AS decrease,
       CAST(coalesce(sum(CASE WHEN mv.move_date <= last_day(months.month) THEN mv.amount END), 0) AS DECIMAL(22,2)) AS closing
FROM br CROSS JOIN months
LEFT JOIN (SELECT mv.*, a.branch_id FROM mv JOIN agreements a ON a.agr_id = mv.agr_id) mv ON mv.branch_id = br.branch_id
GROUP BY br.branch_id, months.month
