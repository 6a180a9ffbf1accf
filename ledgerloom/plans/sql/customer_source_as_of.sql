-- Each customer's newest image landed before 2025-01-01 00:00 UTC (ties kept, copies once).
WITH source AS (
    SELECT DISTINCT c.* FROM crm_customers c
    JOIN (SELECT customer_id, max(last_update) AS newest FROM crm_customers
          WHERE last_update < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY customer_id) n
      ON c.customer_id = n.customer_id AND c.last_update = n.newest
)
SELECT * FROM source
