-- Per day: rows the fact load takes versus payments completed under the lenient reading.
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
completed AS (
    SELECT * FROM latest WHERE upper(trim(status)) = 'COMPLETED'
),
taken AS (SELECT transaction_date, count(*) FILTER (WHERE status = 'COMPLETED') AS fact_rows,
                 count(DISTINCT payment_id) FILTER (WHERE status = 'COMPLETED') AS fact_payments
          FROM payments WHERE transaction_date IS NOT NULL GROUP BY 1),
exact AS (SELECT DISTINCT payment_id, transaction_date FROM payments WHERE status = 'COMPLETED'),
done AS (SELECT c.transaction_date, count(*) AS completed_payments,
                count(*) FILTER (WHERE e.payment_id IS NULL) AS missed_payments
         FROM completed c LEFT JOIN exact e
           ON e.payment_id = c.payment_id AND e.transaction_date = c.transaction_date
         WHERE c.transaction_date IS NOT NULL GROUP BY 1)
SELECT t.transaction_date, t.fact_rows, t.fact_payments, coalesce(d.completed_payments, 0) AS completed_payments,
       coalesce(d.missed_payments, 0) AS missed_payments
FROM taken t LEFT JOIN done d USING (transaction_date)
