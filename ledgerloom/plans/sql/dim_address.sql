-- First address dimension load at 2025-01-01: customer, branch and employee addresses.
WITH source AS (
    SELECT DISTINCT c.* FROM crm_customers c
    JOIN (SELECT customer_id, max(last_update) AS newest FROM crm_customers
          WHERE last_update < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY customer_id) n
      ON c.customer_id = n.customer_id AND c.last_update = n.newest
)
SELECT customer_id AS source_id, 'CUST' AS source_type, country_id, region, city, street, street_nr,
       coalesce(apt, 0) AS apt, DATE '2025-01-01' AS valid_from, DATE '9999-12-31' AS valid_until
FROM source
UNION ALL
SELECT branch_id, 'BRANCH', country_id, region, city, street, street_nr, coalesce(apt, 0),
       DATE '2025-01-01', DATE '9999-12-31' FROM branches
UNION ALL
SELECT employee_id, 'EMP', country_id, region, city, street, street_nr, coalesce(apt, 0),
       DATE '2025-01-01', DATE '9999-12-31' FROM employees
