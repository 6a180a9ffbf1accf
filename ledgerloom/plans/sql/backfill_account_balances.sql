-- Balance snapshots of every day of January 2025.
WITH days AS (SELECT CAST(r AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2025-02-01', INTERVAL 1 DAY) t(r)),
rows AS (
    SELECT d.day, a.*, l.interest_past_due, dep.interest_accrued AS dep_interest
    FROM days d JOIN bank_accounts a
      ON a.opening_date <= d.day AND (a.closing_date IS NULL OR a.closing_date >= d.day)
    LEFT JOIN loans l ON l.account_id = a.account_id
    LEFT JOIN deposits dep ON dep.account_id = a.account_id
)
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id, account_id, currency_id, customer_id,
       branch_id, current_balance,
       CAST(CASE WHEN account_type_id IN (SELECT account_type_id FROM account_types
                                          WHERE type_category IN ('DEPOSIT', 'LOAN'))
                 THEN coalesce(dep_interest, interest_past_due, 0) ELSE 0 END AS DECIMAL(18,2))
           AS interest_accrued,
       CASE WHEN closing_date IS NOT NULL THEN 'CLOSED'
            WHEN current_balance < 0 AND account_type_id NOT IN
                 (SELECT account_type_id FROM account_types WHERE type_category = 'LOAN')
            THEN 'OVERDRAWN' ELSE 'ACTIVE' END AS status
FROM rows
