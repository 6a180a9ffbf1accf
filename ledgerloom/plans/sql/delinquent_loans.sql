-- Loans with amounts past due as of 2025-03-31.
SELECT loan_id, account_id, customer_id,
       CAST(coalesce(principal_past_due, 0) + coalesce(interest_past_due, 0) AS DECIMAL(18,2)) AS past_due_total,
       next_payment_date, CAST(next_payment_date - DATE '2025-03-31' AS INTEGER) AS days_until_next
FROM loans
WHERE coalesce(principal_past_due, 0) + coalesce(interest_past_due, 0) > 0
