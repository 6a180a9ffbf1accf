-- Monthly commission and payments per branch.
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
completed AS (
    SELECT * FROM latest WHERE upper(trim(status)) = 'COMPLETED'
)
SELECT CAST(year(transaction_date) * 100 + month(transaction_date) AS INTEGER) AS month, branch_id,
       count(*) AS payments, CAST(sum(commission) AS DECIMAL(38,2)) AS commission_sum,
       count(commission) AS commission_payments
FROM completed GROUP BY ALL
