-- Clean movement table: valid movements, one row per move_id, with the month of the movement.
SELECT DISTINCT move_id, agr_id, part, balance_type, move_date, amount, loaded_at,
       CAST(date_trunc('month', move_date) AS DATE) AS move_month
FROM balance_moves
WHERE move_id IS NOT NULL AND agr_id IS NOT NULL AND balance_type IS NOT NULL
  AND move_date IS NOT NULL AND amount IS NOT NULL
  AND NOT coalesce(move_date > CAST(loaded_at AS DATE), false)
  AND balance_type IN (1, 5, 6, 10, 101, 106, 701, 705, 711, 715, 735, 755, 771, 772, 775, 781, 785)
