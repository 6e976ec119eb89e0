-- Interest of the twelve months up to the business date, added up day by day.
WITH p AS (SELECT CASE WHEN max(move_date) = last_day(max(move_date)) THEN max(move_date)
                       ELSE CAST(date_trunc('month', max(move_date)) AS DATE) - 1 END AS e FROM balance_moves),
days AS (SELECT CAST(unnest(generate_series(date_trunc('month', e) - INTERVAL 11 MONTH, e, INTERVAL 1 DAY)) AS DATE) AS d FROM p),
mv AS (SELECT agr_id, move_date, sum(amount) AS amount
       FROM (SELECT DISTINCT move_id, agr_id, move_date, amount FROM balance_moves WHERE balance_type IN (1, 701)) GROUP BY ALL),
pr AS (SELECT m.agr_id, d.d, sum(m.amount) AS principal FROM mv m JOIN days d ON m.move_date < d.d GROUP BY ALL HAVING sum(m.amount) > 0),
rt AS (SELECT agr_id, term, term_date, coalesce(max(pct), 0) AS pct FROM terms WHERE term IN ('BASE', 'OVERDAY', 'FLOAT', 'INTD') GROUP BY ALL),
known AS (SELECT t.agr_id, t.term, d.d, arg_max(t.pct, t.term_date) AS pct FROM rt t JOIN days d ON t.term_date <= d.d GROUP BY ALL),
rate AS (SELECT agr_id, d, sum(pct) AS rate FROM known GROUP BY ALL HAVING sum(pct) > 0),
x AS (SELECT pr.agr_id, CAST(date_trunc('month', pr.d) AS DATE) AS month, count(*) AS days,
             sum(CAST(pr.principal * 100 AS HUGEINT) * CAST(rate.rate * 1000000 AS HUGEINT)) AS due,
             36500 + 100 * CAST(year(pr.d) % 4 = 0 AS INTEGER) AS parts
      FROM pr JOIN rate ON rate.agr_id = pr.agr_id AND rate.d = pr.d GROUP BY ALL)
SELECT agr_id, month, CAST(days AS INTEGER) AS days,
       CAST((due * 200 + CAST(parts AS HUGEINT) * 100000000) // (CAST(parts AS HUGEINT) * 200000000) / 100 AS DECIMAL(22,2)) AS interest
FROM x
