-- Month-end balances of every agreement and balance type, from its first movement's month to the latest one.
WITH mv AS (SELECT DISTINCT move_id, agr_id, balance_type, move_date, amount FROM balance_moves),
pairs AS (SELECT agr_id, balance_type, date_trunc('month', min(move_date)) AS first FROM mv GROUP BY ALL),
ends AS (
  SELECT agr_id, balance_type,
         CAST(last_day(unnest(generate_series(first, (SELECT max(move_date) FROM mv), INTERVAL 1 MONTH))) AS DATE) AS month_end
  FROM pairs)
SELECT e.agr_id, e.balance_type, e.month_end, CAST(sum(m.amount) AS DECIMAL(22,2)) AS balance
FROM ends e JOIN mv m ON m.agr_id = e.agr_id AND m.balance_type = e.balance_type AND m.move_date <= e.month_end
GROUP BY ALL
