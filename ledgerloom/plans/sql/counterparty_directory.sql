-- Counterparty accounts of completed payments with their most frequent name and bank.
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
paid AS (
    SELECT upper(regexp_replace(counterparty_account, '\s+', '', 'g')) AS counterparty,
           nullif(trim(regexp_replace(upper(counterparty_name), '\s+', ' ', 'g')), '') AS name,
           counterparty_bank_id AS bank_id, transaction_date
    FROM latest WHERE upper(trim(status)) = 'COMPLETED' AND counterparty_account IS NOT NULL
),
totals AS (
    SELECT counterparty, count(DISTINCT name) AS names, min(transaction_date) AS first_day,
           max(transaction_date) AS last_day, count(*) AS payments
    FROM paid GROUP BY counterparty
),
names AS (
    SELECT counterparty, name FROM paid WHERE name IS NOT NULL GROUP BY counterparty, name
    QUALIFY row_number() OVER (PARTITION BY counterparty ORDER BY count(*) DESC, name) = 1
),
banks AS (
    SELECT counterparty, bank_id FROM paid WHERE bank_id IS NOT NULL GROUP BY counterparty, bank_id
    QUALIFY row_number() OVER (PARTITION BY counterparty ORDER BY count(*) DESC, bank_id) = 1
)
SELECT t.counterparty, n.name, t.names, b.bank_id, p.country_id, t.first_day, t.last_day, t.payments
FROM totals t LEFT JOIN names n USING (counterparty) LEFT JOIN banks b USING (counterparty)
LEFT JOIN partner_banks p ON p.bank_id = b.bank_id
