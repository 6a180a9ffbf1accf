-- Status moves between consecutive distinct rows of each payment.
WITH rows AS (SELECT DISTINCT * FROM payments),
moves AS (
    SELECT lag(status) OVER w AS from_status, status AS to_status,
           epoch_us(last_update) - epoch_us(lag(last_update) OVER w) AS delay_us,
           row_number() OVER w AS pos
    FROM rows WINDOW w AS (PARTITION BY payment_id ORDER BY last_update)
)
SELECT from_status, to_status, count(*) AS transitions,
       CAST(max(floor(delay_us / 1000000)) AS BIGINT) AS max_delay_seconds
FROM moves WHERE pos > 1 GROUP BY ALL
