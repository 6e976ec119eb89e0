-- Positive balances of open, not excluded current accounts per client, in roubles, at the business date.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
r AS (
  SELECT b.*, row_number() OVER (
           PARTITION BY account, currency
           ORDER BY balance_date DESC, closing DESC, payment_position DESC NULLS LAST, client_id DESC NULLS LAST,
                    status DESC NULLS LAST, is_excluded DESC NULLS LAST) AS rn
  FROM account_balances b, p WHERE b.balance_date <= p.d),
fx AS (SELECT currency, arg_max(rate, rate_date) AS rate FROM fx_rates, p WHERE rate_date <= p.d GROUP BY currency
       UNION ALL SELECT 'RUR', CAST(1 AS DECIMAL(12,6))),
q AS (
  SELECT r.client_id, greatest(r.closing, 0) * f.rate AS v
  FROM r JOIN fx f ON f.currency = r.currency
  WHERE r.rn = 1 AND (r.account LIKE '40817%' OR r.account LIKE '40820%') AND r.status <> 'З' AND NOT r.is_excluded)
SELECT c.client_id, CAST(round(coalesce(sum(q.v), 0), 2) AS DECIMAL(22,2)) AS balance
FROM (SELECT DISTINCT client_id FROM account_balances) c LEFT JOIN q ON q.client_id = c.client_id
GROUP BY c.client_id
