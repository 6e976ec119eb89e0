-- Form 808 rows for the quarter ending the month before the business date: interest effects from
-- balances and rates at both ends of each agreement's period, principal effects from event types 71-73.
WITH per AS (__INCLUDE(reserve_period)__),
mv AS (SELECT DISTINCT move_id, agr_id, move_date, amount FROM balance_moves WHERE balance_type IN (6, 10, 101, 106)),
i AS (
  SELECT per.agr_id,
         coalesce(sum(CASE WHEN mv.move_date <= per.period_start THEN mv.amount END), 0) AS i0,
         coalesce(sum(CASE WHEN mv.move_date <= per.period_end THEN mv.amount END), 0) AS i1
  FROM per LEFT JOIN mv ON mv.agr_id = per.agr_id GROUP BY per.agr_id),
ev AS (SELECT DISTINCT event_id, agr_id, event_type, event_date, amount FROM loan_events WHERE event_type IN (71, 72, 73)),
pe AS (
  SELECT per.agr_id,
         sum(CASE WHEN ev.event_type = 71 AND ev.amount > 0 THEN ev.amount ELSE 0 END) AS dp,
         sum(CASE WHEN ev.event_type = 72 AND ev.amount > 0 THEN ev.amount ELSE 0 END) AS rp,
         sum(CASE WHEN ev.event_type = 73 AND ev.amount > 0 THEN ev.amount ELSE 0 END) AS fp,
         sum(CASE WHEN ev.event_type = 71 AND ev.amount < 0 THEN -ev.amount ELSE 0 END) AS dn,
         sum(CASE WHEN ev.event_type = 72 AND ev.amount < 0 THEN -ev.amount ELSE 0 END) AS rn,
         sum(CASE WHEN ev.event_type = 73 AND ev.amount < 0 THEN -ev.amount ELSE 0 END) AS fn
  FROM per JOIN ev ON ev.agr_id = per.agr_id AND ev.event_date BETWEEN per.period_start AND per.period_end
  GROUP BY per.agr_id),
x AS (
  SELECT per.agr_id,
         round((CAST(i.i1 AS DOUBLE) - CAST(i.i0 AS DOUBLE)) * coalesce(CAST(per.fx_end AS DOUBLE), 0)
               * coalesce(CAST(per.coef_end AS DOUBLE), 0), 2) AS idebt,
         round((coalesce(CAST(per.coef_end AS DOUBLE), 0) - coalesce(CAST(per.coef_start AS DOUBLE), 0))
               * coalesce(CAST(per.fx_end AS DOUBLE), 0) * CAST(i.i0 AS DOUBLE), 2) AS irate,
         round((coalesce(CAST(per.fx_end AS DOUBLE), 0) - coalesce(CAST(per.fx_start AS DOUBLE), 0))
               * coalesce(CAST(per.coef_start AS DOUBLE), 0) * CAST(i.i0 AS DOUBLE), 2) AS ifx,
         coalesce(pe.dp, 0) AS dp, coalesce(pe.rp, 0) AS rp, coalesce(pe.fp, 0) AS fp,
         coalesce(pe.dn, 0) AS dn, coalesce(pe.rn, 0) AS rn, coalesce(pe.fn, 0) AS fn
  FROM per JOIN i ON i.agr_id = per.agr_id LEFT JOIN pe ON pe.agr_id = per.agr_id),
rows AS (
  SELECT agr_id, 1 AS direction, 0 AS base, dp AS d, rp AS r, fp AS f FROM x
  UNION ALL SELECT agr_id, 2, 0, dn, rn, fn FROM x
  UNION ALL SELECT agr_id, 1, 1, greatest(idebt, 0), greatest(irate, 0), greatest(ifx, 0) FROM x
  UNION ALL SELECT agr_id, 2, 1, greatest(-idebt, 0), greatest(-irate, 0), greatest(-ifx, 0) FROM x)
SELECT agr_id, CAST(direction AS INTEGER) AS direction, CAST(base AS INTEGER) AS base,
       CAST(d AS DECIMAL(22,2)) AS debt_effect, CAST(r AS DECIMAL(22,2)) AS rate_effect,
       CAST(f AS DECIMAL(22,2)) AS fx_effect
FROM rows WHERE d <> 0 OR r <> 0 OR f <> 0
