-- Logon rows with a known user and host (no time bounds or exclusions by default).
SELECT entry_id, ts, username, os_user, host, terminal, returncode FROM logons
WHERE action = 'LOGON' AND username IS NOT NULL AND host IS NOT NULL
