-- Completed payments matched to own accounts by normalised IBAN, per branch pair.
WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1
),
completed AS (
    SELECT * FROM latest WHERE upper(trim(status)) = 'COMPLETED'
)
SELECT c.branch_id AS from_branch_id, a.branch_id AS to_branch_id, count(*) AS transfers,
       CAST(sum(c.amount) AS DECIMAL(38,2)) AS amount_sum
FROM completed c JOIN bank_accounts a
  ON upper(regexp_replace(a.iban, '\s+', '', 'g')) = upper(regexp_replace(c.counterparty_account, '\s+', '', 'g'))
GROUP BY ALL
