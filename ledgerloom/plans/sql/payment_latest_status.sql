-- Each payment's newest row and its number of distinct rows.
WITH rows AS (SELECT DISTINCT * FROM payments)
SELECT payment_id, transaction_date, account_id, amount, status, upper(trim(status)) AS final_status,
       last_update, count(*) OVER (PARTITION BY payment_id) AS versions
FROM rows
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
