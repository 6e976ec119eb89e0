-- Organisation agreements with up to five guarantee accounts (91414..., Cyrillic statuses), each with its
-- rouble balance at the business date and its owner (pledger, else guarantor) and document.
WITH p AS (SELECT max(move_date) AS d FROM balance_moves),
ag AS (SELECT a.agr_id, b.name AS client_name FROM agreements a JOIN borrowers b ON b.client_id = a.client_id
       WHERE b.flag IN (2, 6, 7) AND a.branch_id IS NOT NULL),
items AS (
  SELECT c.agr_id, c.account, coalesce(c.pledger_id, c.guarantor_client_id) AS owner_id,
         row_number() OVER (PARTITION BY c.agr_id, c.account ORDER BY c.collateral_id) AS k
  FROM collateral c
  WHERE c.account IS NOT NULL AND c.account LIKE '91414%' AND c.account_status IN ('О', 'Б', 'Ч', 'А')),
acc AS (
  SELECT agr_id, account, owner_id, row_number() OVER (PARTITION BY agr_id ORDER BY account) AS slot
  FROM items WHERE k = 1 AND agr_id IN (SELECT agr_id FROM ag)),
r AS (
  SELECT b.account, b.closing, row_number() OVER (
           PARTITION BY account
           ORDER BY balance_date DESC, closing DESC, payment_position DESC NULLS LAST, client_id DESC NULLS LAST,
                    status DESC NULLS LAST, is_excluded DESC NULLS LAST) AS rn
  FROM account_balances b, p WHERE b.currency = 'RUR' AND b.balance_date <= p.d),
own AS (SELECT client_id, coalesce(name, '') || chr(10) || coalesce(doc_series, '') || ' ' || coalesce(doc_number, '') AS owner
        FROM borrowers),
f AS (
  SELECT acc.agr_id, acc.slot, acc.account, r.closing AS balance, own.owner
  FROM acc LEFT JOIN r ON r.rn = 1 AND r.account = acc.account LEFT JOIN own ON own.client_id = acc.owner_id
  WHERE acc.slot <= 5)
SELECT ag.agr_id, ag.client_name,
       max(CASE WHEN slot = 1 THEN account END) AS account_1, max(CASE WHEN slot = 1 THEN balance END) AS balance_1,
       max(CASE WHEN slot = 1 THEN owner END) AS owner_1,
       max(CASE WHEN slot = 2 THEN account END) AS account_2, max(CASE WHEN slot = 2 THEN balance END) AS balance_2,
       max(CASE WHEN slot = 2 THEN owner END) AS owner_2,
       max(CASE WHEN slot = 3 THEN account END) AS account_3, max(CASE WHEN slot = 3 THEN balance END) AS balance_3,
       max(CASE WHEN slot = 3 THEN owner END) AS owner_3,
       max(CASE WHEN slot = 4 THEN account END) AS account_4, max(CASE WHEN slot = 4 THEN balance END) AS balance_4,
       max(CASE WHEN slot = 4 THEN owner END) AS owner_4,
       max(CASE WHEN slot = 5 THEN account END) AS account_5, max(CASE WHEN slot = 5 THEN balance END) AS balance_5,
       max(CASE WHEN slot = 5 THEN owner END) AS owner_5
FROM ag JOIN f ON f.agr_id = ag.agr_id
GROUP BY ag.agr_id, ag.client_name
