-- Collateral items valued above zero at the business date, as 'type/subtype(owner)' with the parent
-- item, joined in item order; the owner is the pledger of a pledge or the guarantor of a guarantee.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
vals AS (
  SELECT c.collateral_id, x.amount,
         row_number() OVER (PARTITION BY c.collateral_id ORDER BY x.value_date DESC, x.amount DESC) AS rn
  FROM collateral c, p, (SELECT unnest(c.valuations) AS x) WHERE x.value_date <= p.d),
q AS (SELECT c.* FROM collateral c JOIN vals v ON v.collateral_id = c.collateral_id AND v.rn = 1 WHERE v.amount > 0),
items AS (
  SELECT q.agr_id, q.collateral_id,
         coalesce(q.type_name, '') || '/' || coalesce(q.subtype_name, '') || '(' || coalesce(b.short_name, b.name, '') || ')'
         || CASE WHEN q.parent_id IS NOT NULL THEN ' (к ' || CAST(q.parent_id AS VARCHAR) || ')' ELSE '' END AS t
  FROM q LEFT JOIN borrowers b
    ON b.client_id = CASE WHEN q.kind = 0 THEN q.guarantor_client_id ELSE q.pledger_id END)
SELECT agr_id, string_agg(t, ', ' ORDER BY collateral_id) AS summary, CAST(count(*) AS INTEGER) AS n_items
FROM items WHERE agr_id IN (SELECT agr_id FROM agreements)
GROUP BY agr_id
