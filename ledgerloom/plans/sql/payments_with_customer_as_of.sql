-- Each completed payment with the payer's newest customer image before the day after it.
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
completed AS (
    SELECT * FROM latest WHERE upper(trim(status)) = 'COMPLETED'
),
images AS (SELECT DISTINCT * FROM crm_customers),
matched AS (
    SELECT c.payment_id, i.customer_type, i.risk_category, i.last_update AS version_time
    FROM completed c JOIN images i
      ON i.customer_id = c.customer_id
     AND i.last_update < CAST(c.transaction_date + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
    QUALIFY i.last_update = max(i.last_update) OVER (PARTITION BY c.payment_id)
)
SELECT c.payment_id, c.transaction_date, c.customer_id, c.amount, m.customer_type, m.risk_category,
       m.version_time
FROM completed c LEFT JOIN matched m ON m.payment_id = c.payment_id
