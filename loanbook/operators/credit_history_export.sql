-- Credit bureau report of the last full month, with each month's overdue episodes looked up anew.
WITH p AS (SELECT CASE WHEN max(move_date) = last_day(max(move_date)) THEN max(move_date)
                       ELSE CAST(date_trunc('month', max(move_date)) AS DATE) - 1 END AS e FROM balance_moves),
a AS (SELECT a.*, p.e FROM agreements a, p
      WHERE sign_date <= e AND (status = 2 OR status = 3 AND close_date >= date_trunc('month', e))),
months AS (SELECT agr_id, last_day(CAST(unnest(generate_series(date_trunc('month', sign_date), date_trunc('month', e), INTERVAL 1 MONTH)) AS DATE)) AS m FROM a),
ep AS (SELECT agr_id, start_date, min(CASE WHEN amount = 0 THEN state_date END) AS closed
       FROM overdue_history WHERE kind IN ('A', 'I') GROUP BY agr_id, part, kind, fee_id, start_date),
old AS (SELECT months.agr_id, m, date_diff('day', min(ep.start_date), m) + 1 AS days
        FROM months LEFT JOIN ep ON ep.agr_id = months.agr_id AND ep.start_date <= m AND (closed IS NULL OR closed > m) GROUP BY months.agr_id, m),
marks AS (SELECT agr_id, string_agg(CASE WHEN days IS NULL THEN '1' WHEN days < 30 THEN 'A' WHEN days < 60 THEN '2' WHEN days < 90 THEN '3'
                                         WHEN days < 120 THEN '4' ELSE '5' END, '' ORDER BY m DESC) AS history FROM old GROUP BY agr_id),
b AS (SELECT agr_id, sum(CASE WHEN balance_type IN (1, 701) THEN amount ELSE 0 END) AS debt,
             sum(CASE WHEN balance_type IN (5, 711) THEN amount ELSE 0 END) AS overdue
      FROM (SELECT DISTINCT move_id, agr_id, balance_type, amount FROM balance_moves, p WHERE move_date <= p.e) GROUP BY agr_id)
SELECT a.agr_id, a.agr_no, a.client_id, c.name, c.doc_series, c.doc_number, c.tax_no, a.sign_date,
       CASE WHEN a.close_date <= a.e THEN a.close_date END AS close_date, a.currency,
       CAST(coalesce(b.debt, 0) AS DECIMAL(22,2)) AS debt, CAST(coalesce(b.overdue, 0) AS DECIMAL(22,2)) AS overdue, marks.history
FROM a JOIN borrowers c ON c.client_id = a.client_id AND c.flag IN (1, 4) JOIN marks ON marks.agr_id = a.agr_id LEFT JOIN b ON b.agr_id = a.agr_id
