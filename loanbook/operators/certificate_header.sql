-- Header of each certificate request, printed when the ledger was last loaded.
WITH fx AS (SELECT DISTINCT currency, rate_date, rate FROM fx_rates),
r AS (SELECT DISTINCT * FROM certificate_requests)
SELECT r.request_id, r.agr_id, (SELECT max(loaded_at) FROM balance_moves) AS printed_at,
       strftime(business_date, '%d.%m.%Y') AS today,
       strftime(business_date + 1, '%d.%m.%Y') AS next_day,
       strftime(business_date - 1, '%d.%m.%Y') AS previous_day,
       strftime(last_day(business_date) + 1, '%d.%m.%Y') AS next_month,
       ['январь', 'февраль', 'март', 'апрель', 'май', 'июнь', 'июль', 'август', 'сентябрь', 'октябрь', 'ноябрь',
        'декабрь'][month(business_date)] AS month_name,
       CAST(year(business_date) AS VARCHAR) AS year,
       u.login, u.full_name AS user_name, u.short_name AS user_short_name, u.phone AS user_phone, u.position AS user_position,
       (SELECT arg_max(rate, rate_date) FROM fx WHERE currency = 'USD' AND rate_date <= r.business_date) AS usd_rate,
       (SELECT arg_max(rate, rate_date) FROM fx WHERE currency = 'EUR' AND rate_date <= r.business_date) AS eur_rate,
       (SELECT arg_max(rate, rate_date) FROM fx WHERE currency = 'USD' AND rate_date < r.business_date) AS usd_rate_previous,
       (SELECT arg_max(rate, rate_date) FROM fx WHERE currency = 'EUR' AND rate_date < r.business_date) AS eur_rate_previous
FROM r LEFT JOIN (SELECT DISTINCT * FROM users) u ON u.user_id = r.user_id
