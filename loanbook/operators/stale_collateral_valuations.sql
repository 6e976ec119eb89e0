-- Pledges of agreements live at the business date whose latest valuation is missing or over a year old.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
live AS (SELECT a.agr_id FROM agreements a, p
         WHERE a.sign_date <= p.d AND (a.status = 2 OR (a.status = 3 AND a.close_date > p.d))),
items AS (SELECT c.collateral_id, c.agr_id, c.valuations FROM collateral c WHERE c.kind = 1 AND c.agr_id IN (SELECT agr_id FROM live)),
vals AS (
  SELECT i.collateral_id, x.value_date, x.amount,
         row_number() OVER (PARTITION BY i.collateral_id ORDER BY x.value_date DESC, x.amount DESC) AS rn
  FROM items i, p, (SELECT unnest(i.valuations) AS x) WHERE x.value_date <= p.d),
b AS (SELECT i.collateral_id, i.agr_id, v.value_date, v.amount AS value
      FROM items i LEFT JOIN vals v ON v.collateral_id = i.collateral_id AND v.rn = 1),
t AS (SELECT agr_id, sum(coalesce(value, 0)) AS pledged FROM b GROUP BY agr_id)
SELECT b.collateral_id, b.agr_id, b.value_date, CAST(b.value AS DECIMAL(22,2)) AS value,
       CAST(p.d - b.value_date AS INTEGER) AS age_days,
       CASE WHEN t.pledged <> 0 THEN CAST(coalesce(b.value, 0) AS DOUBLE) / CAST(t.pledged AS DOUBLE) END AS pledged_share
FROM b JOIN t ON t.agr_id = b.agr_id, p
WHERE b.value_date IS NULL OR p.d - b.value_date > 365
