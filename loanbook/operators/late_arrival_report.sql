-- Arrival-day quality counts of both feeds; the earliest copy of an id is its first arrival.
WITH m AS (SELECT 'balance_moves' AS source, move_id AS id, loaded_at, move_date AS bdate FROM balance_moves),
e AS (SELECT 'loan_events', event_id, loaded_at, event_date FROM loan_events),
r AS (SELECT * FROM m UNION ALL SELECT * FROM e),
f AS (SELECT source, id, min(loaded_at) AS first_at FROM r GROUP BY 1, 2),
x AS (SELECT r.*, CAST(r.loaded_at AS DATE) AS load_day,
             date_diff('day', r.bdate, CAST(r.loaded_at AS DATE)) AS delay,
             r.loaded_at = f.first_at AS is_first_time
      FROM r JOIN f USING (source, id)),
firsts AS (SELECT source, id, any_value(load_day) AS load_day, any_value(delay) AS delay
           FROM x WHERE is_first_time GROUP BY 1, 2)
SELECT source, load_day, count(*) AS n_rows,
  CAST(count(*) - (SELECT count(*) FROM firsts WHERE firsts.source = x.source AND firsts.load_day = x.load_day) AS BIGINT) AS n_copies,
  CAST((SELECT count(*) FROM firsts WHERE firsts.source = x.source AND firsts.load_day = x.load_day AND firsts.delay > 2) AS BIGINT) AS n_late,
  CAST(greatest(max(delay), 0) AS INTEGER) AS max_lag_days
FROM x GROUP BY source, load_day
