-- The twenty clients with the largest rouble principal over their live agreements at the business date.
WITH e AS (SELECT agr_id, principal_rub FROM (__INCLUDE(balances_in_roubles)__)),
p AS (SELECT max(move_date) AS d FROM balance_moves),
live AS (SELECT a.agr_id, a.client_id FROM agreements a, p
         WHERE a.sign_date <= p.d AND (a.status = 2 OR (a.status = 3 AND a.close_date > p.d))),
per AS (
  SELECT l.client_id, count(*) AS n_agreements, CAST(sum(coalesce(e.principal_rub, 0)) AS DECIMAL(22,2)) AS exposure
  FROM live l LEFT JOIN e ON e.agr_id = l.agr_id GROUP BY l.client_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY exposure DESC, client_id ASC) AS rank FROM per)
SELECT CAST(r.rank AS INTEGER) AS rank, r.client_id, b.name, r.n_agreements, r.exposure
FROM ranked r LEFT JOIN borrowers b ON b.client_id = r.client_id
WHERE r.rank <= 20
