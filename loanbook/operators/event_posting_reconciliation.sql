-- Events whose posting link is missing, dangling or disagrees in amount.
WITH e AS (SELECT DISTINCT event_id, agr_id, event_type, amount, trn_id, trn_sub FROM loan_events),
p AS (SELECT DISTINCT trn_id, trn_sub, amount FROM postings)
SELECT event_id, agr_id, event_type, status, CAST(event_amount AS DECIMAL(22,2)) AS event_amount,
       CAST(posting_amount AS DECIMAL(22,2)) AS posting_amount FROM (
  SELECT e.event_id, e.agr_id, e.event_type, e.amount AS event_amount,
    CASE WHEN e.trn_id IS NULL THEN 'no link'
         WHEN NOT EXISTS (SELECT 1 FROM p WHERE p.trn_id = e.trn_id AND p.trn_sub = e.trn_sub) THEN 'dangling'
         WHEN (SELECT p.amount FROM p WHERE p.trn_id = e.trn_id AND p.trn_sub = e.trn_sub) <> abs(e.amount) THEN 'amount'
    END AS status,
    CASE WHEN e.trn_id IS NOT NULL THEN (SELECT p.amount FROM p WHERE p.trn_id = e.trn_id AND p.trn_sub = e.trn_sub) END AS pa
  FROM e) x, LATERAL (SELECT CASE WHEN x.status = 'amount' THEN x.pa END AS posting_amount)
WHERE status IS NOT NULL
