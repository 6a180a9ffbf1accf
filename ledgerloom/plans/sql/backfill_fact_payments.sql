-- Payment fact rows of every day from 2024-07-01 to 2025-03-31.
SELECT p.payment_id, CAST(strftime(p.transaction_date, '%Y%m%d') AS INTEGER) AS date_id,
       p.customer_id, p.account_id, p.branch_id, p.channel_id, b.country_id,
       p.payment_type_id AS pmnt_type_id, p.counterparty_bank_id AS counterprty_bnk_id,
       p.counterparty_name AS counterprty_name, p.counterparty_account AS counterprty_accnt,
       p.amount, p.commission
FROM payments p LEFT JOIN partner_banks b ON b.bank_id = p.counterparty_bank_id
WHERE p.transaction_date BETWEEN DATE '2024-07-01' AND DATE '2025-03-31' AND p.status = 'COMPLETED'
