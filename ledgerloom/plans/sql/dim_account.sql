-- First account dimension load at 2025-01-01; validity ends on the closing date.
SELECT account_id, iban AS account_iban, opening_date, closing_date, currency_id,
       DATE '2025-01-01' AS valid_from, coalesce(closing_date, DATE '9999-12-31') AS valid_until
FROM bank_accounts
