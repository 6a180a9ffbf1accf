-- Every customer row whose KYC date text is present but not a real yyyy-M-d date.
SELECT customer_id, last_update, kyc_date, 'BAD_KYC_DATE' AS reason
FROM crm_customers
WHERE NOT (kyc_date IS NULL OR (regexp_full_match(kyc_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND try_strptime(kyc_date, '%Y-%m-%d') IS NOT NULL))
