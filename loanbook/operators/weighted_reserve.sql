-- Each loan account's share of its agreement's reserve: principal the day before the business date in
-- roubles, times the risk percentage, split by the account's closing balance.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
lk AS (SELECT agr_id, unnest(links) AS l, unnest(range(1, len(links) + 1)) AS pos FROM agreements),
acc AS (SELECT agr_id, l.account AS account, arg_min(l.currency, pos) AS currency
        FROM lk WHERE l.role IN (1, 5) GROUP BY agr_id, l.account),
r AS (
  SELECT b.*, row_number() OVER (
           PARTITION BY account, currency
           ORDER BY balance_date DESC, closing DESC, payment_position DESC NULLS LAST, client_id DESC NULLS LAST,
                    status DESC NULLS LAST, is_excluded DESC NULLS LAST) AS rn
  FROM account_balances b, p WHERE b.balance_date <= p.d),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.balance_type, m.amount FROM balance_moves m, p
       WHERE m.move_date <= p.d - 1 AND m.balance_type IN (1, 5, 701, 711)),
bal AS (SELECT agr_id,
               sum(CASE WHEN balance_type IN (1, 5) THEN amount ELSE 0 END) AS plain,
               sum(CASE WHEN balance_type IN (701, 711, 5) THEN amount ELSE 0 END) AS ces
        FROM mv GROUP BY agr_id),
risk AS (
  SELECT agr_id, pct FROM (
    SELECT t.agr_id, t.pct, row_number() OVER (PARTITION BY t.agr_id ORDER BY t.term_date DESC, t.pct DESC NULLS LAST) AS rn
    FROM terms t, p WHERE t.term = 'RISK' AND t.term_date <= p.d - 1) WHERE rn = 1),
fx AS (SELECT currency, arg_max(rate, rate_date) AS rate FROM fx_rates, p WHERE rate_date <= p.d GROUP BY currency
       UNION ALL SELECT 'RUR', CAST(1 AS DECIMAL(12,6))),
agr AS (
  SELECT a.agr_id,
         round(CASE WHEN coalesce(a.is_cession, false) THEN coalesce(bal.ces, 0) ELSE coalesce(bal.plain, 0) END
               * fx.rate, 2) AS full_v,
         round(risk.pct, 2) AS risk
  FROM agreements a LEFT JOIN bal ON bal.agr_id = a.agr_id LEFT JOIN risk ON risk.agr_id = a.agr_id
  LEFT JOIN fx ON fx.currency = a.currency)
SELECT acc.agr_id, acc.account,
       CAST(coalesce(r.closing, 0) AS DECIMAL(22,2)) AS balance,
       CAST(agr.full_v AS DECIMAL(22,2)) AS "full",
       CAST(round(agr.full_v * agr.risk / 100, 2) AS DECIMAL(22,2)) AS reserve,
       CAST(CASE WHEN agr.full_v IS NULL OR agr.risk IS NULL THEN 0
                 ELSE round(coalesce(r.closing, 0) * round(agr.full_v * agr.risk / 100, 2)
                            / CASE WHEN agr.full_v = 0 THEN 1 ELSE agr.full_v END, 2) END AS DECIMAL(22,2)) AS share
FROM acc
LEFT JOIN r ON r.rn = 1 AND r.account = acc.account AND r.currency = acc.currency
LEFT JOIN agr ON agr.agr_id = acc.agr_id
