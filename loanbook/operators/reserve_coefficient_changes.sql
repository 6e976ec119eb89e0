-- Changes of the reserve coefficient within the latest whole month, with their effect on the reserve.
WITH p AS (SELECT CASE WHEN max(move_date) = last_day(max(move_date)) THEN max(move_date)
                       ELSE CAST(date_trunc('month', max(move_date)) AS DATE) - 1 END AS e FROM balance_moves),
coef AS (
  SELECT a.*, e,
         (SELECT pct FROM terms t WHERE t.agr_id = a.agr_id AND term = 'RESCOEF' AND term_date < date_trunc('month', e)
          ORDER BY term_date DESC, pct DESC NULLS LAST LIMIT 1) AS o,
         (SELECT pct FROM terms t WHERE t.agr_id = a.agr_id AND term = 'RESCOEF' AND term_date <= e
          ORDER BY term_date DESC, pct DESC NULLS LAST LIMIT 1) AS n
  FROM agreements a, p WHERE sign_date <= e AND (status = 2 OR (status = 3 AND close_date > e))),
b AS (SELECT agr_id, balance_type AS t, sum(amount) AS v
      FROM (SELECT DISTINCT move_id, agr_id, balance_type, amount FROM balance_moves, p WHERE move_date <= p.e) GROUP BY ALL),
x AS (
  SELECT c.*, CASE WHEN currency = 'RUR' THEN 1
                   ELSE (SELECT arg_max(rate, rate_date) FROM fx_rates f WHERE f.currency = c.currency AND rate_date <= c.e) END AS k,
         coalesce((SELECT sum(v) FROM b WHERE b.agr_id = c.agr_id AND (t = 5 OR (c.is_cession AND t IN (701, 711)) OR (NOT c.is_cession AND t = 1))), 0) AS principal,
         coalesce((SELECT sum(v) FROM b WHERE b.agr_id = c.agr_id AND t IN (6, 10, 101, 106)), 0) AS interest
  FROM coef c WHERE coalesce(o, 0) <> coalesce(n, 0))
SELECT agr_id, branch_id, CAST(o / 100 AS DECIMAL(18,8)) AS old_coef, CAST(n / 100 AS DECIMAL(18,8)) AS new_coef,
       CAST(round((coalesce(n, 0) - coalesce(o, 0)) * CAST(k AS DOUBLE) * principal / 100, 2) AS DECIMAL(22,2)) AS principal_effect,
       CAST(round((coalesce(n, 0) - coalesce(o, 0)) * CAST(k AS DOUBLE) * interest / 100, 2) AS DECIMAL(22,2)) AS interest_effect
FROM x
