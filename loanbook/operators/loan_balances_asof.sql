-- Ledger balance per agreement and balance type at the book's business date.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
mv AS (SELECT DISTINCT m.* FROM balance_moves m, p WHERE m.move_date <= p.d)
SELECT agr_id, balance_type, CAST(sum(amount) AS DECIMAL(22,2)) AS balance
FROM mv GROUP BY agr_id, balance_type
