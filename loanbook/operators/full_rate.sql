-- Full cost-of-credit rate: pct on the latest FULLRATE date, greatest on ties.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves)
SELECT a.agr_id,
  CAST((SELECT max(pct) FROM terms t WHERE t.agr_id = a.agr_id AND term = 'FULLRATE'
        AND term_date = (SELECT max(term_date) FROM terms t2, p WHERE t2.agr_id = a.agr_id
                         AND t2.term = 'FULLRATE' AND t2.term_date <= p.d)) AS DECIMAL(12,6)) AS full_rate
FROM agreements a
