-- Every movement with the balance after it, from running sums over each account's whole history.
WITH paid AS (
    SELECT payment_id, account_id, transaction_date, counterparty_account,
           coalesce(amount, 0)::DECIMAL(38,2) AS amount, coalesce(commission, 0)::DECIMAL(38,2) AS commission
    FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) AS nr FROM payments)
    WHERE nr = 1 AND upper(trim(status)) = 'COMPLETED' AND transaction_date IS NOT NULL
), moved AS (
    SELECT account_id, transaction_date, payment_id, 0 AS incoming, counterparty_account AS counterparty,
           -(amount + commission) AS change FROM paid
    UNION ALL
    SELECT a.account_id, p.transaction_date, p.payment_id, 1, payer.iban, p.amount
    FROM paid p JOIN bank_accounts a
      ON upper(regexp_replace(p.counterparty_account, '\s+', '', 'g')) = upper(regexp_replace(a.iban, '\s+', '', 'g'))
    LEFT JOIN bank_accounts payer ON payer.account_id = p.account_id
)
SELECT m.account_id, row_number() OVER forwards AS line, transaction_date, payment_id, counterparty,
       change::DECIMAL(38,2) AS change,
       (current_balance - sum(change) OVER (PARTITION BY m.account_id)
        + sum(change) OVER forwards)::DECIMAL(38,2) AS balance
FROM moved m JOIN bank_accounts a ON a.account_id = m.account_id
WINDOW forwards AS (PARTITION BY m.account_id ORDER BY transaction_date, payment_id, incoming
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
