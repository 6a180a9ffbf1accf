-- First currency dimension load at 2025-01-01.
SELECT currency_id, currency_code, currency_name, DATE '2025-01-01' AS valid_from,
       DATE '9999-12-31' AS valid_until
FROM reference_currencies
