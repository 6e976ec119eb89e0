-- Agreement with itself and all ancestors, by recursive parent walk.
WITH RECURSIVE walk(agr_id, ancestor_id, depth) AS (
  SELECT agr_id, agr_id, 0 FROM agreements
  UNION ALL
  SELECT w.agr_id, a.parent_id, w.depth + 1
  FROM walk w JOIN agreements a ON a.agr_id = w.ancestor_id
  WHERE a.parent_id IS NOT NULL)
SELECT agr_id, ancestor_id, CAST(depth AS INTEGER) AS depth FROM walk
