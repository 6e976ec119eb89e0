-- Reserve charged and released over the quarter ending the month before the business date.
WITH p AS (SELECT CAST(date_trunc('month', max(move_date)) - INTERVAL 1 DAY AS DATE) AS e FROM balance_moves),
q AS (SELECT e, CAST(date_trunc('month', e) - INTERVAL 2 MONTH AS DATE) AS b FROM p),
live AS (SELECT a.agr_id FROM agreements a, q
         WHERE a.sign_date <= q.e AND (a.status = 2 OR (a.status = 3 AND a.close_date > q.e))),
ev AS (
  SELECT DISTINCT e.event_id, e.agr_id, e.event_type, e.trn_id, e.trn_sub FROM loan_events e, q
  WHERE e.event_date BETWEEN q.b AND q.e
    AND (e.event_type BETWEEN 51 AND 54 OR e.event_type BETWEEN 151 AND 158 OR e.event_type BETWEEN 251 AND 254)
    AND e.agr_id IN (SELECT agr_id FROM live)),
po AS (SELECT DISTINCT trn_id, trn_sub, trn_date, debit_account, credit_account, amount FROM postings),
linked AS (
  SELECT CASE WHEN ev.event_type IN (51, 53, 151, 153, 155, 157, 251, 253) THEN po.amount ELSE 0 END AS c,
         CASE WHEN ev.event_type IN (51, 53, 151, 153, 155, 157, 251, 253) THEN 0 ELSE po.amount END AS r
  FROM ev JOIN po ON po.trn_id = ev.trn_id AND po.trn_sub = ev.trn_sub),
direct AS (
  SELECT CASE WHEN debit_account LIKE '70606810%' AND credit_account LIKE '47425%' THEN amount ELSE 0 END AS c,
         CASE WHEN credit_account LIKE '70601810%' AND debit_account LIKE '47425%' THEN amount ELSE 0 END AS r
  FROM po, q WHERE po.trn_date >= q.b AND po.trn_date < q.e)
SELECT CAST(coalesce(sum(c), 0) AS DECIMAL(22,2)) AS charged, CAST(coalesce(sum(r), 0) AS DECIMAL(22,2)) AS released
FROM (SELECT * FROM linked UNION ALL SELECT * FROM direct)
