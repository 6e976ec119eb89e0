-- Live agreements and their principal per branch and overdue-day bucket at the business date.
WITH od AS (SELECT agr_id, overdue_days FROM (__INCLUDE(overdue_days)__)),
p AS (SELECT max(move_date) AS d FROM balance_moves),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.amount FROM balance_moves m, p
       WHERE m.move_date <= p.d AND m.balance_type IN (1, 5)),
pr AS (SELECT agr_id, sum(amount) AS principal FROM mv GROUP BY agr_id),
live AS (SELECT a.* FROM agreements a, p
         WHERE a.sign_date <= p.d AND (a.status = 2 OR (a.status = 3 AND a.close_date > p.d)))
SELECT l.branch_id,
       CASE WHEN od.overdue_days = 0 THEN '0' WHEN od.overdue_days <= 30 THEN '1-30'
            WHEN od.overdue_days <= 60 THEN '31-60' WHEN od.overdue_days <= 90 THEN '61-90' ELSE '91+' END AS bucket,
       count(*) AS n_agreements,
       CAST(sum(coalesce(pr.principal, 0)) AS DECIMAL(22,2)) AS principal
FROM live l JOIN od ON od.agr_id = l.agr_id LEFT JOIN pr ON pr.agr_id = l.agr_id
GROUP BY 1, 2
