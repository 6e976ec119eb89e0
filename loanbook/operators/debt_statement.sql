-- Debt statement lines at the business date, written with correlated sums per line.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
mv AS (SELECT DISTINCT m.move_id, m.agr_id, m.balance_type, m.amount FROM balance_moves m, p WHERE m.move_date <= p.d),
bal AS (SELECT agr_id, balance_type AS t, sum(amount) AS v FROM mv GROUP BY 1, 2),
pd AS (SELECT agr_id, bucket, sum(balance) AS v FROM (__INCLUDE(premium_discount_balance)__) GROUP BY 1, 2),
fees AS (
  SELECT agr_id, fee_id, fee_type FROM (
    SELECT agr_id, f.fee_id AS fee_id, f.fee_type AS fee_type, pos,
           row_number() OVER (PARTITION BY agr_id, f.fee_id ORDER BY pos) AS rn
    FROM (SELECT agr_id, unnest(fees) AS f, unnest(range(1, len(fees) + 1)) AS pos FROM agreements))
  WHERE rn = 1),
du AS (
  SELECT d.*, coalesce(f.fee_type, 0) AS ft,
         coalesce(d.total, 0) - coalesce(d.paid, 0) AS owed
  FROM dues d LEFT JOIN fees f ON d.item = 'FEE' AND f.agr_id = d.agr_id AND f.fee_id = d.fee_id),
a AS (
  SELECT ag.agr_id,
         CASE ag.discount_type WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END AS s
  FROM agreements ag),
amt AS (
  SELECT a.agr_id,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 1), 0) AS b1,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 5), 0) AS b5,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 701), 0)
      + a.s * coalesce((SELECT sum(v) FROM pd WHERE pd.agr_id = a.agr_id AND bucket = 701), 0) AS a701,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 705), 0)
      + a.s * coalesce((SELECT sum(v) FROM pd WHERE pd.agr_id = a.agr_id AND bucket = 705), 0) AS a705,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 735), 0)
      + a.s * coalesce((SELECT sum(v) FROM pd WHERE pd.agr_id = a.agr_id AND bucket = 735), 0) AS a735,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 711), 0)
      + a.s * coalesce((SELECT sum(v) FROM pd WHERE pd.agr_id = a.agr_id AND bucket = 711), 0) AS a711,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 715), 0)
      + a.s * coalesce((SELECT sum(v) FROM pd WHERE pd.agr_id = a.agr_id AND bucket = 715), 0) AS a715,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 755), 0)
      + a.s * coalesce((SELECT sum(v) FROM pd WHERE pd.agr_id = a.agr_id AND bucket = 755), 0) AS a755,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 771), 0) AS a771,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 775), 0) AS a775,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 781), 0) AS a781,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 772), 0) AS a772,
    coalesce((SELECT sum(v) FROM bal WHERE bal.agr_id = a.agr_id AND t = 785), 0) AS a785,
    coalesce((SELECT sum(coalesce(accrued, 0) - coalesce(paid, 0)) FROM du
              WHERE du.agr_id = a.agr_id AND item = 'INT' AND row_type IN ('O', 'R')
                AND due_date = (SELECT min(due_date) FROM du d2, p
                                WHERE d2.agr_id = a.agr_id AND d2.item = 'INT'
                                  AND d2.row_type IN ('O', 'R') AND d2.due_date >= p.d)), 0) AS l2,
    coalesce((SELECT sum(owed) FROM du
              WHERE du.agr_id = a.agr_id AND item = 'FEE' AND row_type = 'R' AND ft = 0
                AND due_date = (SELECT min(due_date) FROM du d2, p
                                WHERE d2.agr_id = du.agr_id AND d2.fee_id IS NOT DISTINCT FROM du.fee_id
                                  AND d2.item = 'FEE' AND d2.row_type = 'R' AND d2.ft = 0
                                  AND d2.due_date >= p.d)), 0) AS l3,
    coalesce((SELECT sum(owed) FROM du, p WHERE du.agr_id = a.agr_id AND item = 'INT'
              AND row_type IN ('O', 'R') AND due_date < p.d), 0) AS l12,
    coalesce((SELECT sum(owed) FROM du, p WHERE du.agr_id = a.agr_id AND item = 'FEE'
              AND row_type = 'R' AND ft = 0 AND due_date < p.d), 0) AS l13,
    coalesce((SELECT sum(owed) FROM du, p WHERE du.agr_id = a.agr_id AND
              ((item = 'FEE' AND row_type = 'R' AND ft = 1 AND due_date < p.d) OR item = 'FINE')), 0) AS l21
  FROM a),
lines AS (
  SELECT agr_id, n AS line_no, CAST(v AS DECIMAL(22,2)) AS amount FROM (
    SELECT agr_id, 1 AS n, greatest(b1 + a701, 0) AS v FROM amt UNION ALL
    SELECT agr_id, 2, l2 FROM amt UNION ALL
    SELECT agr_id, 3, l3 FROM amt UNION ALL
    SELECT agr_id, 4, greatest(a705 + a735, 0) FROM amt UNION ALL
    SELECT agr_id, 5, greatest(a771 + a775, 0) FROM amt UNION ALL
    SELECT agr_id, 6, greatest(a781, 0) FROM amt UNION ALL
    SELECT agr_id, 11, greatest(b5 + a711, 0) FROM amt UNION ALL
    SELECT agr_id, 12, l12 FROM amt UNION ALL
    SELECT agr_id, 13, l13 FROM amt UNION ALL
    SELECT agr_id, 14, greatest(a715 + a755, 0) FROM amt UNION ALL
    SELECT agr_id, 15, greatest(a772, 0) FROM amt UNION ALL
    SELECT agr_id, 16, greatest(a785, 0) FROM amt UNION ALL
    SELECT agr_id, 21, l21 FROM amt)
  WHERE v <> 0)
SELECT agr_id,
       CAST((SELECT count(*) FROM lines l2 WHERE l2.agr_id = l.agr_id AND l2.line_no <= l.line_no) AS INTEGER) AS row_no,
       CAST(line_no AS INTEGER) AS line_no, amount,
       CAST(floor(abs(amount)) AS BIGINT) AS units,
       CAST((abs(amount) - floor(abs(amount))) * 100 AS INTEGER) AS kopecks,
       CAST((SELECT sum(amount) FROM lines l2 WHERE l2.agr_id = l.agr_id AND l2.line_no <= l.line_no) AS DECIMAL(22,2)) AS running_total
FROM lines l
