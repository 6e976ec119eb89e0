-- Borrower name, actual address, agreement number and date, and the cession notice form and seller.
WITH x AS (
  SELECT a.agr_id, b.name AS client_name, list_filter(b.addresses, lambda v: v.addr_type = 3)[1].full_text AS actual_address,
         a.agr_no, strftime(a.sign_date, '%d.%m.%Y') AS sign_text, a.sign_date,
         (coalesce(a.is_cession, false) OR coalesce(a.index_code = 'цс', false)) AS purchased
  FROM agreements a LEFT JOIN borrowers b ON b.client_id = a.client_id)
SELECT agr_id, client_name, actual_address, agr_no, sign_text, purchased,
       CASE WHEN purchased THEN CASE WHEN sign_date >= DATE '2015-11-01' THEN 'new' ELSE 'old' END END AS notice_form,
       CASE WHEN purchased THEN CASE WHEN contains(agr_no, 'КПК') THEN 'marker' ELSE 'other' END END AS seller
FROM x
