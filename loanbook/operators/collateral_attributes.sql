-- Vehicle attributes at the business date: under each item's first root 'Автомобиль' numbered 1, each
-- child attribute's latest row, printed 'name:value' in attribute order and ended by three spaces.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
rows AS (SELECT c.collateral_id, unnest(c.attributes) AS a FROM collateral c),
root AS (
  SELECT collateral_id, min(a.attr_id) AS root_id FROM rows
  WHERE a.parent_attr_id IS NULL AND a.name = 'Автомобиль' AND a.num = 1
  GROUP BY collateral_id),
kids AS (
  SELECT r.collateral_id, r.a.attr_id AS attr_id, r.a.name AS name, r.a.value AS value, r.a.value_date AS value_date
  FROM rows r JOIN root ON root.collateral_id = r.collateral_id, p
  WHERE r.a.parent_attr_id = root.root_id AND r.a.value_date <= p.d),
latest AS (
  SELECT * FROM (
    SELECT kids.*, row_number() OVER (PARTITION BY collateral_id, attr_id
                                      ORDER BY value_date DESC, value DESC NULLS LAST, name DESC NULLS LAST) AS rn
    FROM kids)
  WHERE rn = 1 AND value IS NOT NULL),
txt AS (SELECT collateral_id, string_agg(coalesce(name, '') || ':' || value, '' ORDER BY attr_id) AS t
        FROM latest GROUP BY collateral_id)
SELECT root.collateral_id, txt.t || '   ' AS text
FROM root LEFT JOIN txt ON txt.collateral_id = root.collateral_id
