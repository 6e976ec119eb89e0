-- Debit and credit turnover per account and month; postings counted once per account.
WITH p AS (SELECT DISTINCT trn_id, trn_sub, trn_date, debit_account, credit_account, amount FROM postings),
s AS (SELECT trn_id, trn_sub, CAST(date_trunc('month', trn_date) AS DATE) AS month, debit_account AS account, amount AS debit, NULL AS credit FROM p
      UNION ALL
      SELECT trn_id, trn_sub, CAST(date_trunc('month', trn_date) AS DATE), credit_account, NULL, amount FROM p)
SELECT account, month, CAST(coalesce(sum(debit), 0) AS DECIMAL(22,2)) AS debit,
       CAST(coalesce(sum(credit), 0) AS DECIMAL(22,2)) AS credit,
       count(DISTINCT (trn_id, trn_sub)) AS n_postings
FROM s GROUP BY account, month
