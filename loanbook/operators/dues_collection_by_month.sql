-- Scheduled and paid amounts per due month and item.
SELECT CAST(date_trunc('month', due_date) AS DATE) AS due_month, item,
  count(*) AS n_rows,
  CAST(sum(CASE WHEN total - coalesce(paid, 0) > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_unpaid,
  CAST(sum(total) AS DECIMAL(22,2)) AS scheduled,
  CAST(sum(coalesce(paid, 0)) AS DECIMAL(22,2)) AS paid,
  CASE WHEN sum(total) = 0 THEN NULL ELSE CAST(sum(coalesce(paid, 0)) AS DOUBLE) / CAST(sum(total) AS DOUBLE) END AS ratio
FROM dues GROUP BY 1, 2
