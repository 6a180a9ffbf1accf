-- Normalised codes held by two or more customer ids.
WITH holders AS (
    SELECT DISTINCT regexp_replace(upper(trim(cnp_cui)), '^RO', '') AS code, customer_id
    FROM crm_customers WHERE cnp_cui IS NOT NULL
)
SELECT code, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM holders GROUP BY code HAVING count(*) >= 2
