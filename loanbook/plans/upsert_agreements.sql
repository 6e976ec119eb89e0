-- Current agreement state from one extract: numbers stripped of outer blanks and upper-cased, '' codes NULL.
SELECT agr_id, agr_no, upper(regexp_replace(agr_no, '^\s+|\s+$', '', 'g')) AS agr_no_norm,
       client_id, branch_id, parent_id, status, currency, sign_date, end_date, close_date,
       is_cession, discount_type, nullif(index_code, '') AS index_code, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY agr_id ORDER BY updated_at DESC) AS rn FROM agreements)
WHERE rn = 1
