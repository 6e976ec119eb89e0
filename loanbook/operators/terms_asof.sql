-- Latest condition per agreement, term, tranche and fee: ranked rows.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves)
SELECT agr_id, term, part, fee_id, term_date, int_value, pct, amount FROM (
  SELECT t.*, row_number() OVER (
      PARTITION BY agr_id, term, part, fee_id
      ORDER BY term_date DESC, pct DESC NULLS LAST, amount DESC NULLS LAST, int_value DESC NULLS LAST) AS rn
  FROM terms t, p WHERE t.term_date <= p.d)
WHERE rn = 1
