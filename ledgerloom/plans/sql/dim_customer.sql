-- First customer dimension load at 2025-01-01: as-of source less bad KYC rows.
WITH source AS (
    SELECT DISTINCT c.* FROM crm_customers c
    JOIN (SELECT customer_id, max(last_update) AS newest FROM crm_customers
          WHERE last_update < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY customer_id) n
      ON c.customer_id = n.customer_id AND c.last_update = n.newest
)
SELECT customer_id, first_name AS name, last_name AS surname, cnp_cui,
       CAST(CASE customer_type WHEN 'INDIVIDUAL' THEN 1 WHEN 'SME' THEN 2 WHEN 'CORPORATE' THEN 3 ELSE 0 END AS INTEGER) AS customer_type_id,
       CAST(CASE risk_category WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'VERY_HIGH' THEN 4 ELSE 0 END AS INTEGER) AS risk_category_id,
       CAST(try_strptime(kyc_date, '%Y-%m-%d') AS DATE) AS last_kyc_date,
       customer_id AS address_id, country_id AS nationality_id, relationship_manager_id,
       DATE '2025-01-01' AS valid_from, DATE '9999-12-31' AS valid_until
FROM source WHERE (kyc_date IS NULL OR (regexp_full_match(kyc_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND try_strptime(kyc_date, '%Y-%m-%d') IS NOT NULL))
