-- Today's balance less the movements after each month end, for accounts open that day.
WITH paid AS (
    SELECT account_id, transaction_date, counterparty_account,
           coalesce(amount, 0)::DECIMAL(38,2) AS amount, coalesce(commission, 0)::DECIMAL(38,2) AS commission
    FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) AS nr FROM payments)
    WHERE nr = 1 AND upper(trim(status)) = 'COMPLETED' AND transaction_date IS NOT NULL
), moved AS (
    SELECT account_id, transaction_date AS day, amount + commission AS gone, 0 AS come FROM paid
    UNION ALL
    SELECT a.account_id, p.transaction_date, 0, p.amount
    FROM paid p JOIN bank_accounts a
      ON upper(regexp_replace(p.counterparty_account, '\s+', '', 'g')) = upper(regexp_replace(a.iban, '\s+', '', 'g'))
), ends AS (
    SELECT last_day(m::DATE) AS month_end FROM range(DATE '2024-07-01', DATE '2025-04-01', INTERVAL 1 MONTH) t(m)
), open_accounts AS (
    SELECT month_end, account_id, current_balance FROM ends, bank_accounts
    WHERE opening_date <= month_end AND (closing_date IS NULL OR closing_date >= month_end)
)
SELECT o.month_end, o.account_id,
       coalesce(sum(gone) FILTER (last_day(day) = o.month_end), 0)::DECIMAL(38,2) AS money_out,
       coalesce(sum(come) FILTER (last_day(day) = o.month_end), 0)::DECIMAL(38,2) AS money_in,
       (o.current_balance + coalesce(sum(gone - come) FILTER (day > o.month_end), 0))::DECIMAL(38,2) AS balance
FROM open_accounts o LEFT JOIN moved m ON m.account_id = o.account_id
GROUP BY o.month_end, o.account_id, o.current_balance
