-- Interest on overdue principal up to the business date, from one row per agreement and day.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
mv AS (SELECT agr_id, move_date + 1 AS day, sum(amount) AS amount
       FROM (SELECT DISTINCT move_id, agr_id, move_date, amount FROM balance_moves WHERE balance_type IN (5, 711)) GROUP BY ALL),
grid AS (SELECT agr_id, CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), (SELECT CAST(d AS TIMESTAMP) FROM p), INTERVAL 1 DAY)) AS DATE) AS day
         FROM mv GROUP BY agr_id),
parts AS (SELECT agr_id, move_date AS day, max(part) AS part FROM balance_moves GROUP BY ALL),
tops AS (SELECT agr_id, day, max(part) OVER (PARTITION BY agr_id ORDER BY day) AS part FROM parts),
t AS (SELECT agr_id, part, term_date, max(pct) AS pct FROM terms WHERE term = 'OVDRATE' GROUP BY ALL),
days AS (SELECT g.agr_id, g.day, sum(coalesce(mv.amount, 0)) OVER (PARTITION BY g.agr_id ORDER BY g.day) AS debt
         FROM grid g LEFT JOIN mv USING (agr_id, day)),
topped AS (SELECT days.*, tops.part FROM days ASOF JOIN tops ON days.agr_id = tops.agr_id AND days.day >= tops.day),
rated AS (SELECT x.agr_id, x.day, x.debt, t.pct AS rate
          FROM topped x ASOF JOIN t ON x.agr_id = t.agr_id AND x.part = t.part AND x.day >= t.term_date WHERE x.debt > 0),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY agr_id, debt, rate, year(day) ORDER BY day) AS INTEGER) AS run FROM rated WHERE rate > 0),
r AS (SELECT agr_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days, debt, rate,
             36500 + 100 * CAST(year(min(day)) % 4 = 0 AS INTEGER) AS parts
      FROM runs GROUP BY agr_id, debt, rate, year(day), run),
i AS (SELECT *, CAST((CAST(debt * 100 AS HUGEINT) * CAST(rate * 1000000 AS HUGEINT) * days * 200 + CAST(parts AS HUGEINT) * 100000000)
                     // (CAST(parts AS HUGEINT) * 200000000) / 100 AS DECIMAL(22,2)) AS interest FROM r)
SELECT agr_id, first_day, last_day, days, debt, rate, interest,
       sum(interest) OVER (PARTITION BY agr_id ORDER BY first_day) AS claim_total
FROM i
