-- Revaluation of the twelve months up to the business date, day by day.
WITH p AS (SELECT CASE WHEN max(move_date) = last_day(max(move_date)) THEN max(move_date)
                       ELSE CAST(date_trunc('month', max(move_date)) AS DATE) - 1 END AS e FROM balance_moves),
days AS (SELECT CAST(unnest(generate_series(date_trunc('month', e) - INTERVAL 11 MONTH - INTERVAL 1 DAY, e, INTERVAL 1 DAY)) AS DATE) AS day FROM p),
fx AS (SELECT DISTINCT currency, rate_date, rate FROM fx_rates),
k AS (SELECT c.currency, days.day, coalesce(fx.rate, 0) AS k
      FROM (SELECT DISTINCT currency FROM fx) c CROSS JOIN days ASOF LEFT JOIN fx ON c.currency = fx.currency AND days.day >= fx.rate_date),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.move_date, m.amount FROM balance_moves m JOIN agreements a USING (agr_id)
       WHERE a.currency <> 'RUR' AND (m.balance_type = 5 OR m.balance_type = 1 AND NOT a.is_cession OR m.balance_type IN (701, 711) AND a.is_cession)),
daily AS (SELECT agr_id, greatest(move_date, (SELECT min(day) FROM days)) AS day, sum(amount) AS amount FROM mv GROUP BY ALL),
held AS (SELECT a.agr_id, k.day, k.k, coalesce(d.amount, 0) AS amount, lag(k.k) OVER w AS k0, sum(coalesce(d.amount, 0)) OVER w AS debt
         FROM agreements a JOIN k USING (currency) LEFT JOIN daily d ON d.agr_id = a.agr_id AND d.day = k.day
         WHERE a.currency <> 'RUR' WINDOW w AS (PARTITION BY a.agr_id ORDER BY k.day)),
e AS (SELECT *, (debt - amount) * (k - k0) AS effect, (debt - amount) * k0 AS before FROM held WHERE k0 IS NOT NULL),
m AS (SELECT agr_id, CAST(date_trunc('month', day) AS DATE) AS month,
             round(sum(CASE WHEN day(day) = 1 THEN before END), 2) AS opening, round(sum(amount * k), 2) AS moves,
             round(sum(greatest(effect, 0)), 2) AS gain, round(sum(greatest(-effect, 0)), 2) AS loss,
             round(sum(CASE WHEN day = last_day(day) THEN debt * k END), 2) AS closing
      FROM e GROUP BY ALL)
SELECT * FROM m WHERE opening <> 0 OR moves <> 0 OR gain <> 0 OR loss <> 0 OR closing <> 0
