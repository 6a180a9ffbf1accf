-- First branch dimension load at 2025-01-01; status exactly 'INACTIVE' closes on the load date.
SELECT branch_id, branch_name, branch_id AS address_id, manager_id, DATE '2025-01-01' AS valid_from,
       CASE WHEN status = 'INACTIVE' THEN DATE '2025-01-01' ELSE DATE '9999-12-31' END AS valid_until
FROM branches
