-- One row per customer as of 2025-03-31.
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
completed AS (
    SELECT * FROM latest WHERE upper(trim(status)) = 'COMPLETED'
),
acc AS (SELECT customer_id, count(*) AS accounts,
               count(*) FILTER (WHERE opening_date <= DATE '2025-03-31' AND (closing_date IS NULL OR closing_date >= DATE '2025-03-31')) AS open_accounts,
               sum(current_balance) FILTER (WHERE opening_date <= DATE '2025-03-31' AND (closing_date IS NULL OR closing_date >= DATE '2025-03-31')) AS open_balance
        FROM bank_accounts GROUP BY customer_id),
ln AS (SELECT customer_id, count(*) AS loans FROM loans GROUP BY customer_id),
dp AS (SELECT a.customer_id, count(*) AS deposits FROM deposits d JOIN bank_accounts a ON a.account_id = d.account_id GROUP BY a.customer_id),
pay AS (SELECT customer_id, count(*) AS completed_payments FROM completed GROUP BY customer_id)
SELECT p.customer_id, coalesce(acc.accounts, 0) AS accounts, coalesce(acc.open_accounts, 0) AS open_accounts,
       CAST(coalesce(acc.open_balance, 0) AS DECIMAL(38,2)) AS open_balance, coalesce(ln.loans, 0) AS loans,
       coalesce(dp.deposits, 0) AS deposits, coalesce(pay.completed_payments, 0) AS completed_payments
FROM (SELECT DISTINCT customer_id FROM crm_customers) p
LEFT JOIN acc USING (customer_id) LEFT JOIN ln USING (customer_id)
LEFT JOIN dp USING (customer_id) LEFT JOIN pay USING (customer_id)
