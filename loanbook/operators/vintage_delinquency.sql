-- Share of agreements past 30 overdue days by signing quarter and whole months on book, over every month
-- end from signing to the last month end before the business date (or the closing date).
WITH RECURSIVE p AS (SELECT max(move_date) AS d FROM balance_moves),
lme AS (SELECT CASE WHEN last_day(d) = d THEN d ELSE CAST(date_trunc('month', d) - INTERVAL 1 DAY AS DATE) END AS l FROM p),
first_end AS (SELECT last_day(min(sign_date)) AS f FROM agreements),
ends AS (
  SELECT last_day(CAST(first_end.f + to_months(CAST(k AS INTEGER)) AS DATE)) AS e
  FROM first_end, lme, range(0, 600) t(k)
  WHERE last_day(CAST(first_end.f + to_months(CAST(k AS INTEGER)) AS DATE)) <= lme.l),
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
  FROM kept JOIN lin ON lin.anc = kept.agr_id WHERE kept.hi >= kept.lo),
od AS (SELECT e, agr_id, count(DISTINCT day) AS n FROM days GROUP BY e, agr_id),
grid AS (
  SELECT a.agr_id, a.sign_date, ends.e
  FROM agreements a, ends, lme
  WHERE a.sign_date <= ends.e AND ends.e <= least(lme.l, coalesce(a.close_date, lme.l)))
SELECT CAST(date_trunc('quarter', g.sign_date) AS DATE) AS vintage,
       CAST((year(g.e) - year(g.sign_date)) * 12 + month(g.e) - month(g.sign_date) AS INTEGER) AS months_on_book,
       count(*) AS n_agreements,
       count(*) FILTER (WHERE coalesce(od.n, 0) > 30) AS n_bad,
       CAST(count(*) FILTER (WHERE coalesce(od.n, 0) > 30) AS DOUBLE) / count(*) AS bad_share
FROM grid g LEFT JOIN od ON od.agr_id = g.agr_id AND od.e = g.e
GROUP BY 1, 2
