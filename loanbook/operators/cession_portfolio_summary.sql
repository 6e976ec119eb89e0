-- Purchased loans at the business date per seller marker and signing quarter.
WITH pd AS (SELECT agr_id, sum(balance) AS v FROM (__INCLUDE(premium_discount_balance)__) GROUP BY agr_id),
p AS (SELECT max(move_date) AS d FROM balance_moves),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.amount FROM balance_moves m, p
       WHERE m.move_date <= p.d AND m.balance_type IN (1, 5)),
pr AS (SELECT agr_id, sum(amount) AS v FROM mv GROUP BY agr_id),
bought AS (
  SELECT agr_id, CASE WHEN contains(agr_no, 'КПК') THEN 'marker' ELSE 'other' END AS seller,
         CAST(date_trunc('quarter', sign_date) AS DATE) AS sign_quarter
  FROM agreements WHERE coalesce(is_cession, false) OR coalesce(index_code = 'цс', false))
SELECT b.seller, b.sign_quarter, count(*) AS n_agreements,
       CAST(coalesce(sum(pr.v), 0) AS DECIMAL(22,2)) AS principal,
       CAST(coalesce(sum(pd.v), 0) AS DECIMAL(22,2)) AS premium_discount
FROM bought b LEFT JOIN pr ON pr.agr_id = b.agr_id LEFT JOIN pd ON pd.agr_id = b.agr_id
GROUP BY b.seller, b.sign_quarter
