-- Kind and check-digit validity of each (customer, code).
WITH pairs AS (SELECT DISTINCT customer_id, cnp_cui FROM crm_customers WHERE cnp_cui IS NOT NULL),
coded AS (SELECT customer_id, cnp_cui, regexp_replace(upper(trim(cnp_cui)), '^RO', '') AS code FROM pairs),
kinds AS (SELECT *, CASE WHEN regexp_full_match(code, '[0-9]{13}') THEN 'CNP'
                         WHEN regexp_full_match(code, '[0-9]{2,10}') THEN 'CUI' ELSE 'OTHER' END AS kind FROM coded)
SELECT customer_id, cnp_cui, kind,
       CASE kind
         WHEN 'CNP' THEN (CASE WHEN s % 11 = 10 THEN 1 ELSE s % 11 END) = CAST(code[13] AS INTEGER)
         WHEN 'CUI' THEN (CASE WHEN (t * 10) % 11 = 10 THEN 0 ELSE (t * 10) % 11 END) = CAST(code[-1] AS INTEGER)
         ELSE false END AS is_valid
FROM (
  SELECT *,
    CASE WHEN kind = 'CNP' THEN
      list_sum(list_transform(range(1, 13), lambda i: CAST(code[i] AS INTEGER) * [2,7,9,1,4,6,3,5,8,2,7,9][i])) END AS s,
    CASE WHEN kind = 'CUI' THEN
      list_sum(list_transform(range(1, 10), lambda i: CAST(lpad(code[1:length(code) - 1], 9, '0')[i] AS INTEGER) * [7,5,3,2,1,7,5,3,2][i])) END AS t
  FROM kinds)
