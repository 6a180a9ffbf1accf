-- Days before 2025-02-01 whose exactly-completed rows landed at or after the cut-off.
SELECT CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_id, count(*) AS late_rows
FROM payments
WHERE status = 'COMPLETED' AND last_update >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
  AND transaction_date < DATE '2025-02-01'
GROUP BY 1
