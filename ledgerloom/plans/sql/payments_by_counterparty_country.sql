-- Monthly completed payments by the counterparty bank's country.
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
completed AS (
    SELECT * FROM latest WHERE upper(trim(status)) = 'COMPLETED'
)
SELECT CAST(year(c.transaction_date) * 100 + month(c.transaction_date) AS INTEGER) AS month,
       b.country_id, any_value(trim(r.country_name)) AS country_name, count(*) AS payments,
       CAST(sum(c.amount) AS DECIMAL(38,2)) AS amount_sum
FROM completed c LEFT JOIN partner_banks b ON b.bank_id = c.counterparty_bank_id
LEFT JOIN reference_countries r ON r.country_id = b.country_id
GROUP BY 1, 2
