-- Premium/discount balance per bucket: both sub-buckets added.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
ev AS (SELECT DISTINCT e.event_id, e.agr_id, e.event_type AS t, e.subtype AS s, e.amount AS a
       FROM loan_events e, p WHERE e.event_date <= p.d),
c AS (
  SELECT agr_id,
    CASE WHEN t IN (794,795) AND s = 701 THEN a
         WHEN t IN (791,797) AND s = 702 THEN -a
         WHEN t = 796 AND s = 704 THEN -a
         WHEN t IN (709,710) AND s = 711 THEN -a
         WHEN t = 793 AND (s IN (702,706,736,746,756) OR s IS NULL) THEN -a ELSE 0 END AS b701_1,
    0 AS b701_2,
    CASE WHEN t IN (794,795) AND s = 705 THEN a
         WHEN t = 797 AND s = 706 THEN -a
         WHEN t = 796 AND s = 708 THEN -a
         WHEN t IN (709,710) AND s = 715 THEN -a ELSE 0 END AS b705_1,
    0 AS b705_2,
    CASE WHEN t IN (794,795) AND s = 735 THEN a
         WHEN t IN (709,710) AND s = 745 THEN -a ELSE 0 END AS b735_1,
    0 AS b735_2,
    CASE WHEN t IN (709,710) AND s = 711 THEN a
         WHEN t IN (791,797) AND s = 712 THEN -a
         WHEN t = 796 AND s = 714 THEN -a ELSE 0 END AS b711_1,
    CASE WHEN t = 797 AND s = 722 THEN -a
         WHEN t = 796 AND s = 724 THEN -a ELSE 0 END AS b711_2,
    CASE WHEN t IN (709,710) AND s = 715 THEN a
         WHEN t IN (791,797) AND s = 716 THEN -a
         WHEN t = 796 AND s = 718 THEN -a ELSE 0 END AS b715_1,
    CASE WHEN t = 795 AND s = 725 THEN -a
         WHEN t = 797 AND s = 726 THEN -a
         WHEN t = 796 AND s = 728 THEN -a ELSE 0 END AS b715_2,
    CASE WHEN t IN (709,710) AND s = 745 THEN a
         WHEN t IN (709,710) AND s = 755 THEN -a
         WHEN t IN (791,797) AND s = 746 THEN -a
         WHEN t = 796 AND s = 748 THEN -a ELSE 0 END AS b755_1,
    CASE WHEN t = 795 AND s = 755 THEN -a
         WHEN t = 797 AND s = 756 THEN -a
         WHEN t = 796 AND s = 758 THEN -a ELSE 0 END AS b755_2
  FROM ev),
s AS (SELECT agr_id, sum(b701_1) b701_1, sum(b701_2) b701_2, sum(b705_1) b705_1, sum(b705_2) b705_2,
             sum(b735_1) b735_1, sum(b735_2) b735_2, sum(b711_1) b711_1, sum(b711_2) b711_2,
             sum(b715_1) b715_1, sum(b715_2) b715_2, sum(b755_1) b755_1, sum(b755_2) b755_2
      FROM c GROUP BY agr_id)
SELECT agr_id, bucket, CAST(balance AS DECIMAL(22,2)) AS balance FROM (
  SELECT agr_id, 701 AS bucket, b701_1 + b701_2 AS balance FROM s UNION ALL
  SELECT agr_id, 705, b705_1 + b705_2 FROM s UNION ALL
  SELECT agr_id, 735, b735_1 + b735_2 FROM s UNION ALL
  SELECT agr_id, 711, b711_1 + b711_2 FROM s UNION ALL
  SELECT agr_id, 715, b715_1 + b715_2 FROM s UNION ALL
  SELECT agr_id, 755, b755_1 + b755_2 FROM s)
