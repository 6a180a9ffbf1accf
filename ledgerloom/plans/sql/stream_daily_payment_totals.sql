-- Completed payments (newest completed row) and their value per transaction date.
WITH c AS (
    SELECT * FROM payments WHERE upper(trim(status)) = 'COMPLETED'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
)
SELECT transaction_date, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_sum
FROM c GROUP BY 1
