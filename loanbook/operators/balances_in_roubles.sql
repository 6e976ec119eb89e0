-- Principal (balance types 1 and 5) at the business date, in agreement currency, roubles and dollars.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.amount FROM balance_moves m, p
       WHERE m.move_date <= p.d AND m.balance_type IN (1, 5)),
pr AS (SELECT agr_id, sum(amount) AS principal FROM mv GROUP BY agr_id),
fx AS (SELECT currency, arg_max(rate, rate_date) AS rate FROM fx_rates, p WHERE rate_date <= p.d GROUP BY currency
       UNION ALL SELECT 'RUR', CAST(1 AS DECIMAL(12,6)))
SELECT a.agr_id, a.currency,
       CAST(coalesce(pr.principal, 0) AS DECIMAL(22,2)) AS principal,
       CAST(round(coalesce(pr.principal, 0) * f.rate, 2) AS DECIMAL(22,2)) AS principal_rub,
       CAST(round(coalesce(pr.principal, 0) * f.rate / t.rate, 2) AS DECIMAL(22,2)) AS principal_t
FROM agreements a
LEFT JOIN pr ON pr.agr_id = a.agr_id
LEFT JOIN fx f ON f.currency = a.currency
LEFT JOIN fx t ON t.currency = 'USD'
