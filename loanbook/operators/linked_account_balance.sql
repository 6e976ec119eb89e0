-- Main payment account plus eligible extra accounts (closing, floored at zero each) in agreement currency.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
r AS (
  SELECT b.*, row_number() OVER (
           PARTITION BY account, currency
           ORDER BY balance_date DESC, closing DESC, payment_position DESC NULLS LAST, client_id DESC NULLS LAST,
                    status DESC NULLS LAST, is_excluded DESC NULLS LAST) AS rn
  FROM account_balances b, p WHERE b.balance_date <= p.d),
v AS (SELECT account, currency, closing AS value FROM r WHERE rn = 1),
fx AS (SELECT currency, arg_max(rate, rate_date) AS rate FROM fx_rates, p WHERE rate_date <= p.d GROUP BY currency
       UNION ALL SELECT 'RUR', CAST(1 AS DECIMAL(12,6))),
lk AS (
  SELECT agr_id, currency AS agr_currency, is_other_accounts_pay,
         unnest(links) AS l, unnest(range(1, len(links) + 1)) AS pos
  FROM agreements),
main AS (
  SELECT agr_id, arg_min(l.account, pos) AS account, arg_min(l.currency, pos) AS currency
  FROM lk WHERE l.role = 0 AND l.link_type = 1 GROUP BY agr_id),
main_v AS (
  SELECT m.agr_id, greatest(coalesce(v.value, 0), 0) AS mv
  FROM main m LEFT JOIN v ON v.account = m.account AND v.currency = m.currency),
extras AS (
  SELECT DISTINCT agr_id, agr_currency, l.account AS account, l.currency AS currency
  FROM lk WHERE l.role = 0 AND l.link_type IN (2, 100) AND l.pay_order IS NOT NULL
            AND coalesce(is_other_accounts_pay, false)),
extra_v AS (
  SELECT e.agr_id, sum(greatest(coalesce(v.value, 0), 0) * xf.rate / af.rate) AS ev
  FROM extras e
  LEFT JOIN v ON v.account = e.account AND v.currency = e.currency
  LEFT JOIN fx xf ON xf.currency = e.currency
  LEFT JOIN fx af ON af.currency = e.agr_currency
  GROUP BY e.agr_id)
SELECT a.agr_id, CAST(round(main_v.mv + coalesce(extra_v.ev, 0), 2) AS DECIMAL(22,2)) AS balance
FROM agreements a LEFT JOIN main_v ON main_v.agr_id = a.agr_id LEFT JOIN extra_v ON extra_v.agr_id = a.agr_id
