-- Rows and open rows of every table after a first dimension run at 2025-01-01.
WITH source AS (
    SELECT DISTINCT c.* FROM crm_customers c
    JOIN (SELECT customer_id, max(last_update) AS newest FROM crm_customers
          WHERE last_update < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY customer_id) n
      ON c.customer_id = n.customer_id AND c.last_update = n.newest
),
good AS (
    SELECT * FROM source
    WHERE kyc_date IS NULL OR (regexp_full_match(kyc_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND try_strptime(kyc_date, '%Y-%m-%d') IS NOT NULL)
)
SELECT 'dim_date' AS table_name, CAST(4018 AS BIGINT) AS total_rows, CAST(4018 AS BIGINT) AS open_rows
UNION ALL SELECT 'dim_address', n, n FROM (SELECT (SELECT count(*) FROM source) + (SELECT count(*) FROM branches) + (SELECT count(*) FROM employees) AS n)
UNION ALL SELECT 'dim_country', count(*), count(*) FROM reference_countries
UNION ALL SELECT 'dim_customer_type', count(DISTINCT coalesce(customer_type, chr(0)) ), count(DISTINCT coalesce(customer_type, chr(0))) FROM good
UNION ALL SELECT 'dim_risk_category', count(DISTINCT coalesce(risk_category, chr(0))), count(DISTINCT coalesce(risk_category, chr(0))) FROM good
UNION ALL SELECT 'dim_employees', count(*), count(*) FILTER (WHERE termination_date IS NULL) FROM employees
UNION ALL SELECT 'dim_branch', count(*), count(*) FILTER (WHERE status IS DISTINCT FROM 'INACTIVE') FROM branches
UNION ALL SELECT 'dim_bank', count(*), count(*) FROM partner_banks
UNION ALL SELECT 'dim_departments', count(*), count(*) FILTER (WHERE active IS DISTINCT FROM 'N') FROM bank_departments
UNION ALL SELECT 'dim_currency', count(*), count(*) FROM reference_currencies
UNION ALL SELECT 'dim_customer', count(*), count(*) FROM good
UNION ALL SELECT 'dim_account', count(*), count(*) FILTER (WHERE closing_date IS NULL) FROM bank_accounts
