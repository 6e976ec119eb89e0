-- Differences between ledger and linked accounts at the business date, in roubles, without taking out premiums.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
fx AS (SELECT currency, arg_max(rate, rate_date) AS k FROM fx_rates, p WHERE rate_date <= p.d GROUP BY currency
       UNION ALL SELECT 'RUR', 1),
kinds(measure, roles, types) AS (VALUES ('principal', [1], [1, 701]), ('overdue', [5, 711], [5, 711]),
                                        ('interest', [6, 10, 101, 106], [6, 10, 101, 106])),
b AS (SELECT agr_id, balance_type AS t, sum(amount) AS v
      FROM (SELECT DISTINCT move_id, agr_id, balance_type, amount FROM balance_moves, p WHERE move_date <= p.d) GROUP BY ALL),
ac AS (SELECT account, currency, arg_max(closing, (balance_date, closing)) AS v FROM account_balances, p WHERE balance_date <= p.d GROUP BY ALL),
l AS (SELECT DISTINCT agr_id, l.role AS role, l.account AS account, l.currency AS currency
      FROM (SELECT agr_id, unnest(links) AS l FROM agreements)),
x AS (
  SELECT a.agr_id, measure,
         CAST(round(coalesce((SELECT sum(v) FROM b WHERE b.agr_id = a.agr_id AND list_contains(types, t)), 0) * coalesce(fx.k, 0), 2) AS DECIMAL(22,2)) AS ledger,
         CAST(round(coalesce((SELECT sum(ac.v * f.k) FROM (SELECT DISTINCT account, currency FROM l WHERE l.agr_id = a.agr_id AND list_contains(roles, role)) o
                              JOIN ac ON ac.account = o.account AND ac.currency = o.currency JOIN fx f ON f.currency = o.currency), 0), 2) AS DECIMAL(22,2)) AS accounts
  FROM agreements a CROSS JOIN kinds LEFT JOIN fx ON fx.currency = a.currency)
SELECT agr_id, measure, ledger, accounts, ledger - accounts AS difference FROM x WHERE ledger <> accounts
