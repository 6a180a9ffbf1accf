-- Customer history after the 2025-01-01 load and the 2025-02-01 merge.
WITH first_src AS (
    SELECT DISTINCT c.* FROM crm_customers c
    JOIN (SELECT customer_id, max(last_update) AS newest FROM crm_customers
          WHERE last_update < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY customer_id) n
      ON c.customer_id = n.customer_id AND c.last_update = n.newest),
second_src AS (
    SELECT DISTINCT c.* FROM crm_customers c
    JOIN (SELECT customer_id, max(last_update) AS newest FROM crm_customers
          WHERE last_update < TIMESTAMPTZ '2025-02-01 00:00:00+00' GROUP BY customer_id) n
      ON c.customer_id = n.customer_id AND c.last_update = n.newest),
d1 AS (SELECT customer_id, first_name AS name, last_name AS surname, cnp_cui,
       CAST(CASE customer_type WHEN 'INDIVIDUAL' THEN 1 WHEN 'SME' THEN 2 WHEN 'CORPORATE' THEN 3 ELSE 0 END AS INTEGER) AS customer_type_id,
       CAST(CASE risk_category WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'VERY_HIGH' THEN 4 ELSE 0 END AS INTEGER) AS risk_category_id,
       CAST(try_strptime(kyc_date, '%Y-%m-%d') AS DATE) AS last_kyc_date,
       customer_id AS address_id, country_id AS nationality_id, relationship_manager_id, DATE '2025-01-01' AS valid_from, DATE '9999-12-31' AS valid_until
       FROM first_src WHERE (kyc_date IS NULL OR (regexp_full_match(kyc_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND try_strptime(kyc_date, '%Y-%m-%d') IS NOT NULL))),
d2 AS (SELECT customer_id, first_name AS name, last_name AS surname, cnp_cui,
       CAST(CASE customer_type WHEN 'INDIVIDUAL' THEN 1 WHEN 'SME' THEN 2 WHEN 'CORPORATE' THEN 3 ELSE 0 END AS INTEGER) AS customer_type_id,
       CAST(CASE risk_category WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'VERY_HIGH' THEN 4 ELSE 0 END AS INTEGER) AS risk_category_id,
       CAST(try_strptime(kyc_date, '%Y-%m-%d') AS DATE) AS last_kyc_date,
       customer_id AS address_id, country_id AS nationality_id, relationship_manager_id, DATE '2025-02-01' AS valid_from, DATE '9999-12-31' AS valid_until
       FROM second_src WHERE (kyc_date IS NULL OR (regexp_full_match(kyc_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND try_strptime(kyc_date, '%Y-%m-%d') IS NOT NULL))),
expired AS (SELECT o.* FROM d1 o WHERE EXISTS (SELECT 1 FROM d2 s WHERE s.customer_id = o.customer_id AND (o.name IS DISTINCT FROM s.name OR o.surname IS DISTINCT FROM s.surname OR o.cnp_cui IS DISTINCT FROM s.cnp_cui OR o.customer_type_id IS DISTINCT FROM s.customer_type_id OR o.risk_category_id IS DISTINCT FROM s.risk_category_id OR o.last_kyc_date IS DISTINCT FROM s.last_kyc_date OR o.nationality_id IS DISTINCT FROM s.nationality_id OR o.relationship_manager_id IS DISTINCT FROM s.relationship_manager_id))),
survivors AS (SELECT o.* FROM d1 o WHERE NOT EXISTS (SELECT 1 FROM d2 s WHERE s.customer_id = o.customer_id AND (o.name IS DISTINCT FROM s.name OR o.surname IS DISTINCT FROM s.surname OR o.cnp_cui IS DISTINCT FROM s.cnp_cui OR o.customer_type_id IS DISTINCT FROM s.customer_type_id OR o.risk_category_id IS DISTINCT FROM s.risk_category_id OR o.last_kyc_date IS DISTINCT FROM s.last_kyc_date OR o.nationality_id IS DISTINCT FROM s.nationality_id OR o.relationship_manager_id IS DISTINCT FROM s.relationship_manager_id)))
SELECT * FROM survivors
UNION ALL
SELECT customer_id, name, surname, cnp_cui, customer_type_id, risk_category_id, last_kyc_date, address_id,
       nationality_id, relationship_manager_id, valid_from, DATE '2025-01-31' FROM expired
UNION ALL
SELECT s.* FROM d2 s WHERE NOT EXISTS (SELECT 1 FROM survivors v WHERE v.customer_id = s.customer_id)
