-- Last date the limit was set to zero, else the end date.
SELECT a.agr_id,
  coalesce((SELECT max(term_date) FROM terms t WHERE t.agr_id = a.agr_id AND term = 'LIMIT' AND amount = 0),
           a.end_date) AS limit_close_date
FROM agreements a
