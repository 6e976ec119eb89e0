-- Users with at least five failed logons in a ten-minute window aligned to the hour.
SELECT username, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
       count(*) AS n_failed, count(DISTINCT host) AS n_hosts
FROM logons
WHERE action = 'LOGON' AND returncode <> 0 AND username IS NOT NULL
GROUP BY username, time_bucket(INTERVAL 10 MINUTE, ts)
HAVING count(*) >= 5
