-- Clean posting table: valid postings, one row per (trn_id, trn_sub), with the month of the posting.
SELECT DISTINCT trn_id, trn_sub, trn_date, debit_account, credit_account, currency, credit_currency,
       amount, purpose, uin, details, CAST(date_trunc('month', trn_date) AS DATE) AS trn_month
FROM postings
WHERE trn_id IS NOT NULL AND trn_sub IS NOT NULL AND trn_date IS NOT NULL AND debit_account IS NOT NULL
  AND credit_account IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL AND amount > 0
  AND regexp_full_match(debit_account, '[0-9]{20}') AND regexp_full_match(credit_account, '[0-9]{20}')
