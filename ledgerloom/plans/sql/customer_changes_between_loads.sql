-- Tracked customer columns that changed between the two loads.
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
o1 AS (SELECT * FROM d1 QUALIFY count(*) OVER (PARTITION BY customer_id) = 1),
s1 AS (SELECT * FROM d2 QUALIFY count(*) OVER (PARTITION BY customer_id) = 1)
SELECT o.customer_id, v.column_name, v.old_value, v.new_value
FROM o1 o JOIN s1 s USING (customer_id),
LATERAL (VALUES
('name', CAST(o.name AS VARCHAR), CAST(s.name AS VARCHAR), o.name IS DISTINCT FROM s.name),
('surname', CAST(o.surname AS VARCHAR), CAST(s.surname AS VARCHAR), o.surname IS DISTINCT FROM s.surname),
('cnp_cui', CAST(o.cnp_cui AS VARCHAR), CAST(s.cnp_cui AS VARCHAR), o.cnp_cui IS DISTINCT FROM s.cnp_cui),
('customer_type_id', CAST(o.customer_type_id AS VARCHAR), CAST(s.customer_type_id AS VARCHAR), o.customer_type_id IS DISTINCT FROM s.customer_type_id),
('risk_category_id', CAST(o.risk_category_id AS VARCHAR), CAST(s.risk_category_id AS VARCHAR), o.risk_category_id IS DISTINCT FROM s.risk_category_id),
('last_kyc_date', strftime(o.last_kyc_date, '%Y-%m-%d'), strftime(s.last_kyc_date, '%Y-%m-%d'), o.last_kyc_date IS DISTINCT FROM s.last_kyc_date),
('nationality_id', CAST(o.nationality_id AS VARCHAR), CAST(s.nationality_id AS VARCHAR), o.nationality_id IS DISTINCT FROM s.nationality_id),
('relationship_manager_id', CAST(o.relationship_manager_id AS VARCHAR), CAST(s.relationship_manager_id AS VARCHAR), o.relationship_manager_id IS DISTINCT FROM s.relationship_manager_id)
) v(column_name, old_value, new_value, differs)
WHERE v.differs
