-- Account history after loads on 2025-01-01 and 2025-02-01 of unchanged sources.
WITH d1 AS (SELECT account_id, iban AS account_iban, opening_date, closing_date, currency_id,
                   DATE '2025-01-01' AS valid_from, coalesce(closing_date, DATE '9999-12-31') AS valid_until
            FROM bank_accounts),
d2 AS (SELECT account_id, iban AS account_iban, opening_date, closing_date, currency_id,
              DATE '2025-02-01' AS valid_from, coalesce(closing_date, DATE '9999-12-31') AS valid_until
       FROM bank_accounts),
open1 AS (SELECT * FROM d1 WHERE valid_until = DATE '9999-12-31'),
expired AS (SELECT o.* FROM open1 o WHERE EXISTS (SELECT 1 FROM d2 s WHERE s.account_id = o.account_id AND (
    o.account_iban IS DISTINCT FROM s.account_iban OR o.opening_date IS DISTINCT FROM s.opening_date
    OR o.closing_date IS DISTINCT FROM s.closing_date OR o.currency_id IS DISTINCT FROM s.currency_id))),
survivors AS (SELECT * FROM open1 EXCEPT ALL SELECT * FROM expired)
SELECT * FROM d1 WHERE valid_until <> DATE '9999-12-31'
UNION ALL SELECT * FROM survivors
UNION ALL SELECT account_id, account_iban, opening_date, closing_date, currency_id, valid_from, DATE '2025-01-31' FROM expired
UNION ALL SELECT s.* FROM d2 s WHERE NOT EXISTS (SELECT 1 FROM survivors v WHERE v.account_id = s.account_id)
