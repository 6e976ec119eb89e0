-- Live agreements of the quarter ending the month before the business date, with clipped ends and
-- exchange and reserve rates at both ends.
WITH p AS (SELECT CAST(date_trunc('month', max(move_date)) - INTERVAL 1 DAY AS DATE) AS e FROM balance_moves),
q AS (SELECT e, CAST(date_trunc('month', e) - INTERVAL 2 MONTH AS DATE) AS b FROM p),
live AS (
  SELECT a.agr_id, a.currency,
         CASE WHEN a.sign_date BETWEEN q.b AND q.e THEN a.sign_date ELSE q.b END AS period_start,
         CASE WHEN a.end_date BETWEEN q.b AND q.e THEN a.end_date ELSE q.e END AS period_end
  FROM agreements a, q
  WHERE a.sign_date <= q.e AND (a.status = 2 OR (a.status = 3 AND a.close_date > q.e))),
fx AS (SELECT DISTINCT currency, rate_date, rate FROM fx_rates)
SELECT l.agr_id, l.period_start, l.period_end,
       CAST(CASE WHEN l.currency = 'RUR' THEN 1 ELSE greatest((SELECT arg_max(f.rate, f.rate_date) FROM fx f
              WHERE f.currency = l.currency AND f.rate_date <= l.period_start), 0) END AS DECIMAL(12,6)) AS fx_start,
       CAST(CASE WHEN l.currency = 'RUR' THEN 1 ELSE greatest((SELECT arg_max(f.rate, f.rate_date) FROM fx f
              WHERE f.currency = l.currency AND f.rate_date <= l.period_end), 0) END AS DECIMAL(12,6)) AS fx_end,
       CAST((SELECT t.pct FROM terms t WHERE t.agr_id = l.agr_id AND t.term = 'RESCOEF' AND t.term_date <= l.period_start
             ORDER BY t.term_date DESC, t.pct DESC NULLS LAST LIMIT 1) / 100 AS DECIMAL(18,8)) AS coef_start,
       CAST((SELECT t.pct FROM terms t WHERE t.agr_id = l.agr_id AND t.term = 'RESCOEF' AND t.term_date <= l.period_end
             ORDER BY t.term_date DESC, t.pct DESC NULLS LAST LIMIT 1) / 100 AS DECIMAL(18,8)) AS coef_end
FROM live l
