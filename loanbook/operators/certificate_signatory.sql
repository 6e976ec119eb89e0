-- Signatory block of each certificate request, initials first.
WITH u AS (SELECT DISTINCT *, regexp_split_to_array(trim(full_name), '\s+') AS n FROM users)
SELECT r.request_id, r.agr_id, r.signatory_id, u.full_name,
       CASE WHEN u.user_id IS NOT NULL THEN concat_ws(' ', left(n[2], 1) || '.', left(n[3], 1) || '.', n[1]) END AS short_name,
       u.position, u.authority, strftime(u.authority_date, '%d.%m.%Y') AS authority_date,
       nullif(trim(u.office_name), '') AS office_name, u.town, u.address AS office_address
FROM certificate_requests r LEFT JOIN u ON u.user_id = r.signatory_id
