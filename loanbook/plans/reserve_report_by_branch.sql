-- Form 808 rows of every branch: the reserve movement rows with the agreement's branch.
SELECT a.branch_id, m.agr_id, m.direction, m.base, m.debt_effect, m.rate_effect, m.fx_effect
FROM (__INCLUDE(reserve_movement)__) m JOIN agreements a ON a.agr_id = m.agr_id
