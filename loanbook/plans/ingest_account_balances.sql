-- Account balance history: distinct complete rows, the greatest closing per account, currency and date.
WITH v AS (
  SELECT DISTINCT * FROM account_balances
  WHERE account IS NOT NULL AND currency IS NOT NULL AND balance_date IS NOT NULL AND closing IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY account, currency, balance_date
    ORDER BY closing DESC, payment_position DESC NULLS LAST, client_id DESC NULLS LAST,
             status DESC NULLS LAST, is_excluded DESC NULLS LAST) AS rn
  FROM v)
SELECT account, currency, balance_date, closing, payment_position, client_id, status, is_excluded
FROM r WHERE rn = 1
