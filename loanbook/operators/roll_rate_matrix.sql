-- Transitions between overdue-day buckets from each month end to the next, for agreements live at both.
WITH m AS (__INCLUDE(monthly_overdue_days)__),
b AS (
  SELECT agr_id, month_end,
         CASE WHEN overdue_days = 0 THEN '0' WHEN overdue_days <= 30 THEN '1-30' WHEN overdue_days <= 60 THEN '31-60'
              WHEN overdue_days <= 90 THEN '61-90' ELSE '91+' END AS bucket
  FROM m),
ends AS (SELECT DISTINCT month_end AS e FROM m),
pairs AS (SELECT e, lead(e) OVER (ORDER BY e) AS nxt FROM ends),
t AS (
  SELECT pairs.e AS month_end, b0.bucket AS from_bucket, b1.bucket AS to_bucket
  FROM pairs
  JOIN b b0 ON b0.month_end = pairs.e
  JOIN b b1 ON b1.month_end = pairs.nxt AND b1.agr_id = b0.agr_id
  JOIN agreements a ON a.agr_id = b0.agr_id
  WHERE a.sign_date <= pairs.e
    AND (a.status = 2 OR (a.status = 3 AND a.close_date > pairs.e))
    AND (a.status = 2 OR (a.status = 3 AND a.close_date > pairs.nxt)))
SELECT month_end, from_bucket, to_bucket, count(*) AS n,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY month_end, from_bucket) AS share
FROM t GROUP BY month_end, from_bucket, to_bucket
