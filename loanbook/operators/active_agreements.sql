-- Agreements in active status.
SELECT agr_id, agr_no, client_id, branch_id, currency, sign_date, end_date FROM agreements WHERE status = 2
