-- Normalised IBAN and its ISO 13616 mod-97 check.
WITH n AS (SELECT account_id, upper(regexp_replace(iban, '\s+', '', 'g')) AS iban_normalized
           FROM bank_accounts WHERE iban IS NOT NULL)
SELECT account_id, iban_normalized,
       coalesce(length(iban_normalized) BETWEEN 15 AND 34
         AND regexp_full_match(iban_normalized, '[A-Z]{2}[0-9]{2}[A-Z0-9]+')
         AND list_reduce(
               string_split(array_to_string(list_transform(
                   string_split(iban_normalized[5:] || iban_normalized[1:4], ''),
                   lambda ch: CASE WHEN regexp_full_match(ch, '[A-Z]') THEN CAST(ascii(ch) - 55 AS VARCHAR) ELSE ch END), ''), ''),
               lambda acc, d: CAST((CAST(acc AS INTEGER) * 10 + CAST(d AS INTEGER)) % 97 AS VARCHAR), '0') = '1', false)
         AS is_valid
FROM n
