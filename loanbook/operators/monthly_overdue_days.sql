-- Overdue days (default parameters) at each of the twelve month ends up to the business date's last
-- month end, by expanding clipped episodes of the agreement and its ancestors into days.
WITH RECURSIVE p AS (SELECT max(move_date) AS d FROM balance_moves),
l AS (SELECT CASE WHEN last_day(d) = d THEN d ELSE CAST(date_trunc('month', d) - INTERVAL 1 DAY AS DATE) END AS m FROM p),
ends AS (SELECT last_day(CAST(l.m - to_months(CAST(k AS INTEGER)) AS DATE)) AS e FROM l, range(0, 12) t(k)),
lin(agr_id, anc) AS (
  SELECT agr_id, agr_id FROM agreements
  UNION
  SELECT lin.agr_id, a.parent_id FROM lin JOIN agreements a ON a.agr_id = lin.anc WHERE a.parent_id IS NOT NULL),
ep AS (
  SELECT agr_id, part, kind, coalesce(fee_id, 0) AS fee, start_date,
         min(CASE WHEN amount = 0 THEN state_date END) AS zero_date, max(amount) AS top
  FROM overdue_history WHERE kind IN ('A', 'I')
  GROUP BY agr_id, part, kind, coalesce(fee_id, 0), start_date),
iv AS (
  SELECT ends.e, ep.agr_id, ep.start_date, coalesce(ep.zero_date - 2, ends.e) AS en
  FROM ep, ends WHERE ep.start_date <= ends.e AND (ep.kind = 'A' OR ep.top > 0.01)),
kept AS (
  SELECT e, agr_id, CASE WHEN e - start_date > 180 THEN e - 179 ELSE start_date END AS lo, least(en, e) AS hi
  FROM iv WHERE e - en <= 180),
days AS (
  SELECT kept.e, lin.agr_id, unnest(generate_series(kept.lo, kept.hi, INTERVAL 1 DAY)) AS day
  FROM kept JOIN lin ON lin.anc = kept.agr_id WHERE kept.hi >= kept.lo)
SELECT a.agr_id, ends.e AS month_end, CAST(count(DISTINCT days.day) AS INTEGER) AS overdue_days
FROM agreements a JOIN ends ON a.sign_date <= ends.e
LEFT JOIN days ON days.agr_id = a.agr_id AND days.e = ends.e
GROUP BY a.agr_id, ends.e
