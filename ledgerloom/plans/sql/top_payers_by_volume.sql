-- The 100 customers with the largest completed amount.
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
completed AS (
    SELECT * FROM latest WHERE upper(trim(status)) = 'COMPLETED'
),
sums AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_sum FROM completed
         WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY amount_sum DESC, customer_id) AS INTEGER) AS rank,
       customer_id, amount_sum
FROM sums QUALIFY rank <= 100
