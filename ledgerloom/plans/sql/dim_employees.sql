-- First employee dimension load at 2025-01-01 with the employee's own address key.
SELECT employee_id, first_name AS employee_name, last_name AS employee_surname,
       phone_number AS employee_phone, email AS employee_email, department_id AS employee_dep_id,
       employee_id AS employee_address_id, DATE '2025-01-01' AS valid_from,
       coalesce(termination_date, DATE '9999-12-31') AS valid_until
FROM employees
