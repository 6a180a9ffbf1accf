-- Loan exposure per group of customers linked by shared codes or co-borrowed loans, and currency.
WITH RECURSIVE codes AS (
    SELECT DISTINCT regexp_replace(upper(trim(cnp_cui)), '^RO', '') AS code, customer_id
    FROM crm_customers WHERE cnp_cui IS NOT NULL
),
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM codes a JOIN codes b USING (code)
    UNION SELECT l.customer_id, o.customer_id FROM loans l JOIN bank_accounts o USING (account_id)
    WHERE l.customer_id IS NOT NULL AND o.customer_id IS NOT NULL
),
both_ways AS (SELECT a, b FROM links WHERE a != b UNION SELECT b, a FROM links WHERE a != b),
reached(a, b) AS (
    SELECT a, a FROM both_ways UNION SELECT r.a, w.b FROM reached r JOIN both_ways w ON w.a = r.b
),
clients AS (SELECT a AS customer_id, min(b) AS group_id, count(DISTINCT b) AS customers FROM reached GROUP BY a),
book AS (
    SELECT coalesce(c.group_id, l.customer_id) AS group_id, o.currency_id,
           CASE WHEN l.customer_id IS NULL THEN 0 ELSE coalesce(c.customers, 1) END AS customers,
           coalesce(l.loan_amount, 0) - coalesce(l.principal_paid, 0) AS exposure,
           coalesce(l.principal_past_due, 0) + coalesce(l.interest_past_due, 0) AS past_due
    FROM loans l LEFT JOIN clients c ON c.customer_id = l.customer_id
    LEFT JOIN bank_accounts o ON o.account_id = l.account_id
),
grouped AS (
    SELECT group_id, currency_id, max(customers) AS customers, count(*) AS loans,
           CAST(sum(exposure) AS DECIMAL(38,2)) AS exposure, CAST(sum(past_due) AS DECIMAL(38,2)) AS past_due
    FROM book GROUP BY group_id, currency_id
)
SELECT *, CAST(exposure AS DOUBLE) / nullif(CAST(sum(exposure) OVER (PARTITION BY currency_id) AS DOUBLE), 0) AS exposure_share
FROM grouped
