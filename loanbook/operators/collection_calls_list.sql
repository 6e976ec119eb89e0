-- Live agreements with interest past due at the business date, in calling order.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
late AS (__INCLUDE(interest_days_past_due)__),
lines AS (__INCLUDE(debt_statement)__),
x AS (
  SELECT a.agr_id, a.agr_no, a.client_id, b.name,
         nullif(array_to_string(list_filter([b.phone1, b.phone2, b.phone3], lambda x: x IS NOT NULL), ', '), '') AS phones,
         late.days, a.currency,
         CAST(coalesce((SELECT sum(total - coalesce(paid, 0)) FROM dues WHERE dues.agr_id = a.agr_id AND item = 'INT' AND due_date < p.d
                        AND total - coalesce(paid, 0) > 0), 0)
              + CASE WHEN a.is_cession THEN coalesce((SELECT amount FROM lines WHERE lines.agr_id = a.agr_id AND line_no = 14), 0) ELSE 0 END
              AS DECIMAL(22,2)) AS amount,
         CASE WHEN a.currency = 'RUR' THEN 1
              ELSE (SELECT arg_max(rate, rate_date) FROM fx_rates f WHERE f.currency = a.currency AND rate_date <= p.d) END AS k
  FROM agreements a CROSS JOIN p JOIN late ON late.agr_id = a.agr_id LEFT JOIN borrowers b ON b.client_id = a.client_id
  WHERE late.days > 0 AND a.sign_date <= p.d AND (a.status = 2 OR (a.status = 3 AND a.close_date > p.d))),
y AS (SELECT *, CAST(round(amount * k, 2) AS DECIMAL(22,2)) AS amount_rub FROM x)
SELECT CAST(row_number() OVER (ORDER BY days DESC, amount_rub DESC NULLS LAST, agr_id) AS INTEGER) AS position,
       agr_id, agr_no, client_id, name, phones, days, currency, amount, amount_rub FROM y
