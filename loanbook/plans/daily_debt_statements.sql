-- Statement lines of the business date, tagged with that date.
SELECT p.d AS as_of, s.agr_id, s.row_no, s.line_no, s.amount, s.units, s.kopecks, s.running_total
FROM (__INCLUDE(debt_statement)__) s, (SELECT max(move_date) AS d FROM balance_moves) p
