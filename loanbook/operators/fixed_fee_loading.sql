-- Fixed-amount fees at the business date as annual percentage points of the debt in roubles.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
fx AS (SELECT currency, arg_max(rate, rate_date) AS k FROM fx_rates, p WHERE rate_date <= p.d GROUP BY currency
       UNION ALL SELECT 'RUR', 1),
f AS (
  SELECT agr_id, sign_date, end_date, own, f.* FROM (
    SELECT agr_id, sign_date, end_date, currency AS own, unnest(fees) AS f, unnest(range(1, len(fees) + 1)) AS pos FROM agreements)
  QUALIFY row_number() OVER (PARTITION BY agr_id, f.fee_id ORDER BY pos) = 1),
c AS (SELECT agr_id, fee_id, amount FROM terms, p WHERE term = 'COMMRATE' AND term_date <= p.d
      QUALIFY row_number() OVER (PARTITION BY agr_id, fee_id ORDER BY term_date DESC, pct DESC NULLS LAST, amount DESC NULLS LAST) = 1),
debt AS (SELECT agr_id, sum(amount) AS v
         FROM (SELECT DISTINCT move_id, agr_id, amount FROM balance_moves, p WHERE move_date <= p.d AND balance_type IN (1, 5)) GROUP BY agr_id),
n AS (SELECT agr_id, fee_id, count(*) AS n FROM dues WHERE item = 'FEE' GROUP BY ALL),
-- Whole months, and the rest in days of 31; two month ends are whole months apart.
m AS (SELECT agr_id, CASE WHEN day(end_date) = day(sign_date) OR (end_date = last_day(end_date) AND sign_date = last_day(sign_date))
                          THEN 12 * (year(end_date) - year(sign_date)) + month(end_date) - month(sign_date)
                          ELSE 12 * (year(end_date) - year(sign_date)) + month(end_date) - month(sign_date)
                               + (day(end_date) - day(sign_date)) / 31.0 END AS m FROM agreements),
x AS (
  SELECT f.agr_id,
         100 * CAST(coalesce(c.amount, f.amount, 0) AS DOUBLE) * coalesce(fk.k, 0)
           * CASE WHEN f.period_code IN (1, 2, 3, 4) THEN coalesce(n.n, 0) WHEN f.period_code = 0 THEN 365 ELSE 1 END
           / (m.m / 12) / (debt.v * ak.k) AS v
  FROM f JOIN m ON m.agr_id = f.agr_id JOIN debt ON debt.agr_id = f.agr_id JOIN fx ak ON ak.currency = f.own
  LEFT JOIN fx fk ON fk.currency = f.currency LEFT JOIN c ON c.agr_id = f.agr_id AND c.fee_id = f.fee_id
  LEFT JOIN n ON n.agr_id = f.agr_id AND n.fee_id = f.fee_id
  WHERE f.mode = 1 AND f.base_code NOT IN (2, 4, 5, 22) AND m.m <> 0 AND debt.v <> 0)
SELECT a.agr_id, coalesce((SELECT sum(v) FROM x WHERE x.agr_id = a.agr_id), 0) AS fixed_fee_loading FROM agreements a
