-- Open current and card accounts without a completed payment in Q1 2025.
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
completed AS (
    SELECT * FROM latest WHERE upper(trim(status)) = 'COMPLETED'
),
activity AS (SELECT account_id, max(transaction_date) AS last_payment_date,
                    bool_or(transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31') AS active
             FROM completed GROUP BY account_id)
SELECT a.account_id, a.customer_id, act.last_payment_date
FROM bank_accounts a LEFT JOIN activity act ON act.account_id = a.account_id
WHERE a.opening_date <= DATE '2025-03-31' AND (a.closing_date IS NULL OR a.closing_date >= DATE '2025-03-31')
  AND a.account_type_id IN (SELECT account_type_id FROM account_types WHERE type_category IN ('CURRENT', 'CARD'))
  AND NOT coalesce(act.active, false)
