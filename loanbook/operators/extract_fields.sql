-- Payment-detail fields: the first "key=" field, value after the first "=", empty as NULL.
WITH p AS (SELECT DISTINCT trn_id, trn_sub, details FROM postings),
f AS (SELECT trn_id, trn_sub, string_split(details, ';') AS parts FROM p)
SELECT trn_id, trn_sub,
  nullif(substr(list_filter(parts, lambda x: starts_with(x, 'INN='))[1], 5), '') AS inn,
  nullif(substr(list_filter(parts, lambda x: starts_with(x, 'KPP='))[1], 5), '') AS kpp,
  nullif(substr(list_filter(parts, lambda x: starts_with(x, 'KBK='))[1], 5), '') AS kbk,
  nullif(substr(list_filter(parts, lambda x: starts_with(x, 'OKTMO='))[1], 7), '') AS oktmo,
  nullif(substr(list_filter(parts, lambda x: starts_with(x, 'PAYER='))[1], 7), '') AS payer,
  nullif(substr(list_filter(parts, lambda x: starts_with(x, 'STATUS='))[1], 8), '') AS status
FROM f
