-- Regular fee dues per due month, branch and fee: charged, paid and the positive remainders.
SELECT CAST(date_trunc('month', d.due_date) AS DATE) AS month, a.branch_id, d.fee_id,
       count(*) AS n_dues,
       CAST(sum(d.total) AS DECIMAL(22,2)) AS charged,
       CAST(sum(coalesce(d.paid, 0)) AS DECIMAL(22,2)) AS paid,
       CAST(sum(greatest(d.total - coalesce(d.paid, 0), 0)) AS DECIMAL(22,2)) AS unpaid
FROM dues d JOIN agreements a ON a.agr_id = d.agr_id
WHERE d.item = 'FEE' AND d.row_type = 'R'
GROUP BY 1, 2, 3
