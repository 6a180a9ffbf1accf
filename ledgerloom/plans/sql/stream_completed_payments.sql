-- Newest completed row per payment, with the counterparty bank's country.
WITH c AS (
    SELECT * FROM payments WHERE upper(trim(status)) = 'COMPLETED'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
)
SELECT c.payment_id, CAST(strftime(c.transaction_date, '%Y%m%d') AS INTEGER) AS date_id, c.customer_id,
       c.account_id, c.amount, c.commission, b.country_id
FROM c LEFT JOIN partner_banks b ON b.bank_id = c.counterparty_bank_id
