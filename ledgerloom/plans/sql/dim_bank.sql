-- First counterparty bank dimension load at 2025-01-01.
SELECT bank_id, bank_name, swift_code, country_id, DATE '2025-01-01' AS valid_from,
       DATE '9999-12-31' AS valid_until
FROM partner_banks
