-- Child values with no parent key, for each source-table link.
WITH links AS (
  SELECT 'loans.account_id' AS child, count(*) AS orphan_rows, count(DISTINCT account_id) AS orphan_values FROM loans WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM bank_accounts WHERE account_id IS NOT NULL)
  UNION ALL SELECT 'deposits.account_id', count(*), count(DISTINCT account_id) FROM deposits WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM bank_accounts WHERE account_id IS NOT NULL)
  UNION ALL SELECT 'payments.account_id', count(*), count(DISTINCT account_id) FROM payments WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM bank_accounts WHERE account_id IS NOT NULL)
  UNION ALL SELECT 'payments.customer_id', count(*), count(DISTINCT customer_id) FROM payments WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'bank_accounts.customer_id', count(*), count(DISTINCT customer_id) FROM bank_accounts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'loans.customer_id', count(*), count(DISTINCT customer_id) FROM loans WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'payments.counterparty_bank_id', count(*), count(DISTINCT counterparty_bank_id) FROM payments WHERE counterparty_bank_id IS NOT NULL AND counterparty_bank_id NOT IN (SELECT bank_id FROM partner_banks WHERE bank_id IS NOT NULL)
  UNION ALL SELECT 'bank_accounts.branch_id', count(*), count(DISTINCT branch_id) FROM bank_accounts WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL)
  UNION ALL SELECT 'payments.branch_id', count(*), count(DISTINCT branch_id) FROM payments WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL)
  UNION ALL SELECT 'bank_accounts.currency_id', count(*), count(DISTINCT currency_id) FROM bank_accounts WHERE currency_id IS NOT NULL AND currency_id NOT IN (SELECT currency_id FROM reference_currencies WHERE currency_id IS NOT NULL)
  UNION ALL SELECT 'bank_accounts.account_type_id', count(*), count(DISTINCT account_type_id) FROM bank_accounts WHERE account_type_id IS NOT NULL AND account_type_id NOT IN (SELECT account_type_id FROM account_types WHERE account_type_id IS NOT NULL)
  UNION ALL SELECT 'loans.loan_officer_id', count(*), count(DISTINCT loan_officer_id) FROM loans WHERE loan_officer_id IS NOT NULL AND loan_officer_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'crm_customers.relationship_manager_id', count(*), count(DISTINCT relationship_manager_id) FROM crm_customers WHERE relationship_manager_id IS NOT NULL AND relationship_manager_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'branches.manager_id', count(*), count(DISTINCT manager_id) FROM branches WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'employees.department_id', count(*), count(DISTINCT department_id) FROM employees WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM bank_departments WHERE department_id IS NOT NULL)
  UNION ALL SELECT 'crm_customers.country_id', count(*), count(DISTINCT country_id) FROM crm_customers WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM reference_countries WHERE country_id IS NOT NULL)
  UNION ALL SELECT 'partner_banks.country_id', count(*), count(DISTINCT country_id) FROM partner_banks WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM reference_countries WHERE country_id IS NOT NULL)
)
SELECT child, orphan_rows, orphan_values FROM links
