-- Daily rates from the first of the business date's year to the business date, by correlated look-up.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
days AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('year', p.d) AS DATE), p.d, INTERVAL 1 DAY)) AS DATE) AS day FROM p),
cur AS (SELECT DISTINCT currency FROM fx_rates UNION SELECT 'RUR')
SELECT c.currency, days.day,
       CAST(CASE WHEN c.currency = 'RUR' THEN 1
                 ELSE (SELECT arg_max(f.rate, f.rate_date) FROM fx_rates f
                        WHERE f.currency = c.currency AND f.rate_date <= days.day) END AS DECIMAL(12,6)) AS rate,
       CASE WHEN c.currency = 'RUR' THEN NULL
            ELSE (SELECT max(f.rate_date) FROM fx_rates f WHERE f.currency = c.currency AND f.rate_date <= days.day)
       END AS rate_date,
       EXISTS (SELECT 1 FROM fx_rates f WHERE f.rate_date = days.day) AS is_workday
FROM cur c, days
