-- (payment_id, last_update) pairs delivered more than once.
SELECT payment_id, last_update, count(*) AS copies FROM payments GROUP BY ALL HAVING count(*) > 1
