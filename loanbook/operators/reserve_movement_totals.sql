-- Form 808 movement rows summed per branch, direction and base.
SELECT a.branch_id, m.direction, m.base, count(DISTINCT m.agr_id) AS n_agreements,
       CAST(sum(m.debt_effect) AS DECIMAL(22,2)) AS debt_effect,
       CAST(sum(m.rate_effect) AS DECIMAL(22,2)) AS rate_effect,
       CAST(sum(m.fx_effect) AS DECIMAL(22,2)) AS fx_effect
FROM (__INCLUDE(reserve_movement)__) m JOIN agreements a ON a.agr_id = m.agr_id
GROUP BY a.branch_id, m.direction, m.base
