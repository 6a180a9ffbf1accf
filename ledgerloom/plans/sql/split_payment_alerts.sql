-- Small completed payments of a customer to one counterparty that add up to 1,000 within 7 days.
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
small AS (
    SELECT customer_id, upper(regexp_replace(counterparty_account, '\s+', '', 'g')) AS counterparty,
           transaction_date AS day, amount
    FROM latest
    WHERE upper(trim(status)) = 'COMPLETED' AND amount > 0 AND amount < 1000 AND customer_id IS NOT NULL
      AND transaction_date IS NOT NULL AND counterparty_account IS NOT NULL
),
days AS (SELECT DISTINCT customer_id, counterparty, day FROM small)
SELECT d.customer_id, d.counterparty, d.day, count(*) AS payments, CAST(sum(s.amount) AS DECIMAL(38,2)) AS amount_sum
FROM days d JOIN small s ON s.customer_id = d.customer_id AND s.counterparty = d.counterparty
                        AND s.day <= d.day AND s.day > d.day - 7
GROUP BY ALL HAVING sum(s.amount) >= 1000
