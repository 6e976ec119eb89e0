-- Live-book principal per agreement currency at the business date, with its rouble value.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.amount FROM balance_moves m, p
       WHERE m.move_date <= p.d AND m.balance_type IN (1, 5)),
pr AS (SELECT agr_id, sum(amount) AS principal FROM mv GROUP BY agr_id),
fx AS (SELECT currency, arg_max(rate, rate_date) AS rate FROM fx_rates, p WHERE rate_date <= p.d GROUP BY currency
       UNION ALL SELECT 'RUR', CAST(1 AS DECIMAL(12,6))),
live AS (SELECT a.* FROM agreements a, p
         WHERE a.sign_date <= p.d AND (a.status = 2 OR (a.status = 3 AND a.close_date > p.d)))
SELECT l.currency, count(*) AS n_agreements,
       CAST(sum(coalesce(pr.principal, 0)) AS DECIMAL(22,2)) AS principal,
       any_value(f.rate) AS rate,
       CAST(round(sum(coalesce(pr.principal, 0)) * any_value(f.rate), 2) AS DECIMAL(22,2)) AS principal_rub
FROM live l LEFT JOIN pr ON pr.agr_id = l.agr_id LEFT JOIN fx f ON f.currency = l.currency
GROUP BY l.currency
