-- Clean event table: valid events, one row per event_id, with the month of the event.
SELECT DISTINCT event_id, agr_id, event_type, subtype, event_date, amount, trn_id, trn_sub, loaded_at,
       CAST(date_trunc('month', event_date) AS DATE) AS event_month
FROM loan_events
WHERE event_id IS NOT NULL AND agr_id IS NOT NULL AND event_type IS NOT NULL
  AND event_date IS NOT NULL AND amount IS NOT NULL
  AND (trn_id IS NULL) = (trn_sub IS NULL)
