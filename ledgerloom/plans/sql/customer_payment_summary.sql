-- Per payer: completed payments, value, first and last day, distinct counterparties.
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
completed AS (
    SELECT * FROM latest WHERE upper(trim(status)) = 'COMPLETED'
)
SELECT customer_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_sum,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(DISTINCT upper(regexp_replace(counterparty_account, '\s+', '', 'g'))) AS counterparties
FROM completed GROUP BY customer_id
