-- Connected groups of clients through agreements' pledgers and guarantors, by a reachability closure.
WITH RECURSIVE p AS (SELECT max(move_date) AS d FROM balance_moves),
e0 AS (
  SELECT a.client_id AS x, c.pledger_id AS y FROM agreements a JOIN collateral c ON c.agr_id = a.agr_id
  WHERE c.pledger_id IS NOT NULL
  UNION
  SELECT a.client_id, c.guarantor_client_id FROM agreements a JOIN collateral c ON c.agr_id = a.agr_id
  WHERE c.guarantor_client_id IS NOT NULL),
edges AS (SELECT x, y FROM e0 UNION SELECT y, x FROM e0),
nodes AS (SELECT client_id AS n FROM agreements UNION SELECT x FROM edges),
reach(n, m) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT reach.n, edges.y FROM reach JOIN edges ON edges.x = reach.m),
grp AS (SELECT n, min(m) AS g FROM reach GROUP BY n),
sz AS (SELECT g, count(*) AS s FROM grp GROUP BY g),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.amount FROM balance_moves m, p
       WHERE m.move_date <= p.d AND m.balance_type IN (1, 5)),
pa AS (SELECT agr_id, sum(amount) AS v FROM mv GROUP BY agr_id),
gp AS (SELECT grp.g, sum(pa.v) AS v FROM agreements a JOIN grp ON grp.n = a.client_id JOIN pa ON pa.agr_id = a.agr_id
       GROUP BY grp.g)
SELECT grp.n AS client_id, grp.g AS group_id, sz.s AS group_size,
       CAST(coalesce(gp.v, 0) AS DECIMAL(22,2)) AS group_principal
FROM grp JOIN sz ON sz.g = grp.g LEFT JOIN gp ON gp.g = grp.g
