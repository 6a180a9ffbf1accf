-- Completed payments whose first completion landed after the transaction day.
WITH first AS (
    SELECT payment_id, min(last_update) AS completed_at, arg_min(transaction_date, last_update) AS transaction_date
    FROM payments WHERE upper(trim(status)) = 'COMPLETED' GROUP BY payment_id
)
SELECT payment_id, transaction_date, completed_at,
       CAST(CAST(completed_at AT TIME ZONE 'UTC' AS DATE) - transaction_date AS INTEGER) AS days_late
FROM first
WHERE CAST(completed_at AT TIME ZONE 'UTC' AS DATE) - transaction_date > 0
