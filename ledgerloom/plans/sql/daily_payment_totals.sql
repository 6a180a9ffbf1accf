-- Completed payments (newest row completed) per day, channel and type.
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
completed AS (
    SELECT * FROM latest WHERE upper(trim(status)) = 'COMPLETED'
)
SELECT transaction_date, channel_id, payment_type_id, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount_sum, CAST(sum(commission) AS DECIMAL(38,2)) AS commission_sum
FROM completed GROUP BY ALL
