-- Customer type codes of the as-of source, numbered in binary order, NULL last.
WITH source AS (
    SELECT DISTINCT c.* FROM crm_customers c
    JOIN (SELECT customer_id, max(last_update) AS newest FROM crm_customers
          WHERE last_update < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY customer_id) n
      ON c.customer_id = n.customer_id AND c.last_update = n.newest
),
codes AS (SELECT DISTINCT customer_type AS code FROM source)
SELECT CAST(row_number() OVER (ORDER BY code COLLATE "C" ASC NULLS LAST) AS INTEGER) AS customer_type_id,
       CASE WHEN code IS NULL THEN NULL ELSE
         array_to_string(list_transform(regexp_extract_all(code, '([A-Za-z0-9]+|[^A-Za-z0-9]+)'),
             lambda r: upper(r[1]) || lower(r[2:])), '') END AS customer_type_name,
       CASE code WHEN 'INDIVIDUAL' THEN 'Individual customer' WHEN 'SME' THEN 'Small and medium enterprise' WHEN 'CORPORATE' THEN 'Large corporate entity' ELSE 'Other customer type' END AS customer_type_description,
       DATE '2025-01-01' AS valid_from, DATE '9999-12-31' AS valid_until
FROM codes
