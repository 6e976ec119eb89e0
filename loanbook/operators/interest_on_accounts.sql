-- Rouble balance of the agreement's interest accounts (link roles 6, 10, 101, 106) at the business date,
-- each account once, divided by 1 + premium rate / 100 for premium cessions.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
r AS (
  SELECT b.*, row_number() OVER (
           PARTITION BY account, currency
           ORDER BY balance_date DESC, closing DESC, payment_position DESC NULLS LAST, client_id DESC NULLS LAST,
                    status DESC NULLS LAST, is_excluded DESC NULLS LAST) AS rn
  FROM account_balances b, p WHERE b.balance_date <= p.d),
fx AS (SELECT currency, arg_max(rate, rate_date) AS rate FROM fx_rates, p WHERE rate_date <= p.d GROUP BY currency
       UNION ALL SELECT 'RUR', CAST(1 AS DECIMAL(12,6))),
lk AS (SELECT agr_id, unnest(links) AS l FROM agreements),
acc AS (SELECT DISTINCT agr_id, l.account AS account, l.currency AS currency FROM lk WHERE l.role IN (6, 10, 101, 106)),
tot AS (
  SELECT acc.agr_id, sum(coalesce(r.closing, 0) * coalesce(fx.rate, 0)) AS v
  FROM acc
  LEFT JOIN r ON r.rn = 1 AND r.account = acc.account AND r.currency = acc.currency
  LEFT JOIN fx ON fx.currency = acc.currency
  GROUP BY acc.agr_id),
dt AS (__INCLUDE(discount_terms)__)
SELECT a.agr_id,
       CAST(round(CASE WHEN coalesce(a.is_cession, false) AND a.discount_type = 2
                       THEN coalesce(tot.v, 0) / (1 + coalesce(dt.premium_rate, 0) / 100)
                       ELSE coalesce(tot.v, 0) END, 2) AS DECIMAL(22,2)) AS interest
FROM agreements a LEFT JOIN tot ON tot.agr_id = a.agr_id LEFT JOIN dt ON dt.agr_id = a.agr_id
