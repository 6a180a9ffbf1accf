-- First department dimension load at 2025-01-01; active = 'N' closes on the load date.
SELECT department_id AS dep_id, department_name AS dep_name, department_desc AS dep_desc,
       DATE '2025-01-01' AS valid_from,
       CASE WHEN active = 'N' THEN DATE '2025-01-01' ELSE DATE '9999-12-31' END AS valid_until
FROM bank_departments
