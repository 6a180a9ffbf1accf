-- First country dimension load at 2025-01-01.
SELECT country_id, country_name, DATE '2025-01-01' AS valid_from, DATE '9999-12-31' AS valid_until
FROM reference_countries
