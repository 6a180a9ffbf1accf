-- Open accounts on 2025-03-31 per branch and currency.
SELECT branch_id, currency_id, count(*) AS accounts, CAST(sum(current_balance) AS DECIMAL(38,2)) AS balance_sum,
       count(*) FILTER (WHERE current_balance < 0) AS negative_accounts
FROM bank_accounts
WHERE opening_date <= DATE '2025-03-31' AND (closing_date IS NULL OR closing_date >= DATE '2025-03-31')
GROUP BY ALL
