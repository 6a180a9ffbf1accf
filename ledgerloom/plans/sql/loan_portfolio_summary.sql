-- Loan book per branch and currency of the loan's account.
SELECT a.branch_id, a.currency_id, count(*) AS loans,
       CAST(sum(l.loan_amount) AS DECIMAL(38,2)) AS loan_amount_sum,
       CAST(sum(l.principal_past_due) AS DECIMAL(38,2)) AS principal_past_due_sum,
       CAST(sum(l.interest_past_due) AS DECIMAL(38,2)) AS interest_past_due_sum,
       count(*) FILTER (WHERE coalesce(l.principal_past_due, 0) + coalesce(l.interest_past_due, 0) > 0) AS delinquent_loans
FROM loans l JOIN bank_accounts a ON a.account_id = l.account_id
GROUP BY ALL
