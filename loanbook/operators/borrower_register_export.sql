-- Active agreements of individuals and sole traders with documents, registered and actual addresses, phones.
SELECT a.agr_id, a.agr_no, a.client_id, b.flag, b.name, b.doc_type, b.doc_series, b.doc_number, b.doc_date,
       b.doc_issuer, b.tax_no,
       list_filter(b.addresses, lambda v: v.addr_type = 1)[1].full_text AS registered_address,
       coalesce(list_filter(b.addresses, lambda v: v.addr_type = 3)[1].full_text,
                list_filter(b.addresses, lambda v: v.addr_type = 2)[1].full_text) AS actual_address,
       CASE WHEN coalesce(b.phone1, b.phone2, b.phone3) IS NOT NULL
            THEN 'тел. ' || concat_ws(', ', b.phone1, b.phone2, b.phone3) || ' ' ELSE ' ' END
       || CASE WHEN b.fax IS NOT NULL THEN 'факс ' || b.fax ELSE ' ' END AS phones
FROM agreements a JOIN borrowers b ON b.client_id = a.client_id
WHERE a.status = 2 AND b.flag IN (1, 4)
