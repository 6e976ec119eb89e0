-- Latest balance row of every account at the business date, with its rouble value.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
r AS (
  SELECT b.*, row_number() OVER (
           PARTITION BY account, currency
           ORDER BY balance_date DESC, closing DESC, payment_position DESC NULLS LAST, client_id DESC NULLS LAST,
                    status DESC NULLS LAST, is_excluded DESC NULLS LAST) AS rn
  FROM account_balances b, p WHERE b.balance_date <= p.d),
fx AS (
  SELECT currency, arg_max(rate, rate_date) AS rate FROM fx_rates, p WHERE rate_date <= p.d GROUP BY currency
  UNION ALL SELECT 'RUR', CAST(1 AS DECIMAL(12,6)))
SELECT r.account, r.currency, r.balance_date, r.closing, r.payment_position, r.client_id, r.status,
       CAST(round(r.closing * fx.rate, 2) AS DECIMAL(22,2)) AS closing_rub
FROM r LEFT JOIN fx ON fx.currency = r.currency
WHERE r.rn = 1
