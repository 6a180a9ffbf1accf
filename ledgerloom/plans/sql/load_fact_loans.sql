-- Loan snapshot for 2025-01-15: every loan with an account, no date filter.
SELECT 20250115 AS date_id, CAST(strftime(a.opening_date, '%Y%m%d') AS INTEGER) AS initial_date_id,
       CAST(strftime(l.next_payment_date, '%Y%m%d') AS INTEGER) AS next_payment_date_id,
       l.loan_officer_id, l.account_id, a.branch_id, a.currency_id, l.customer_id,
       a.interest_type_id AS interest_id, l.loan_amount AS initial_loan_amount, l.principal_paid,
       l.interest_paid, l.principal_past_due, l.interest_past_due
FROM loans l JOIN bank_accounts a ON a.account_id = l.account_id
