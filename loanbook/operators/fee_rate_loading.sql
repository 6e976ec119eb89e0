-- Fees as annual percentage points at the business date: mode 0 adds the rate, mode 2 spreads it by
-- frequency or over the term in months (whole months when the days match or both are month ends).
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
fl AS (SELECT agr_id, unnest(fees) AS f, unnest(range(1, len(fees) + 1)) AS pos FROM agreements),
fee AS (
  SELECT * FROM (
    SELECT agr_id, f.fee_id AS fee_id, f.mode AS mode, f.base_code AS base_code, f.period_code AS period_code,
           f.pct AS pct, row_number() OVER (PARTITION BY agr_id, f.fee_id ORDER BY pos) AS rn
    FROM fl)
  WHERE rn = 1 AND base_code IS NOT NULL AND base_code NOT IN (2, 4, 5, 22)),
cr AS (
  SELECT agr_id, fee_id, pct FROM (
    SELECT t.agr_id, t.fee_id, t.pct,
           row_number() OVER (PARTITION BY t.agr_id, t.fee_id ORDER BY t.term_date DESC, t.pct DESC NULLS LAST,
                                                                     t.amount DESC NULLS LAST) AS rn
    FROM terms t, p WHERE t.term = 'COMMRATE' AND t.term_date <= p.d)
  WHERE rn = 1),
m AS (
  SELECT agr_id,
         (year(end_date) - year(sign_date)) * 12 + month(end_date) - month(sign_date)
         + CASE WHEN day(end_date) = day(sign_date) OR (end_date = last_day(end_date) AND sign_date = last_day(sign_date))
                THEN 0 ELSE (day(end_date) - day(sign_date)) / 31.0 END AS months
  FROM agreements),
x AS (
  SELECT fee.agr_id,
         CAST(coalesce(cr.pct, fee.pct) AS DOUBLE) AS pct, fee.mode,
         CASE fee.period_code WHEN 1 THEN 1.0 WHEN 2 THEN 1.0 / 3 WHEN 3 THEN 1.0 / 6 WHEN 4 THEN 1.0 / 12
                              WHEN 0 THEN 365.0 / 12 ELSE 0.0 END AS f,
         m.months
  FROM fee LEFT JOIN cr ON cr.agr_id = fee.agr_id AND cr.fee_id = fee.fee_id JOIN m ON m.agr_id = fee.agr_id),
c AS (
  SELECT agr_id,
         sum(coalesce(CASE WHEN mode = 0 THEN pct
                           WHEN mode = 2 THEN CASE WHEN months IS NULL OR months = 0 THEN 0.0
                                                   WHEN f = 0 THEN pct * 12 / months ELSE pct * f * 12 END
                           ELSE 0.0 END, 0.0)) AS v
  FROM x GROUP BY agr_id)
SELECT a.agr_id, CAST(coalesce(c.v, 0.0) AS DOUBLE) AS fee_loading
FROM agreements a LEFT JOIN c ON c.agr_id = a.agr_id
