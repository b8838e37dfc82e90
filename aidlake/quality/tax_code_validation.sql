-- Normalised tax codes; a company's eleven digits must pass the Luhn check.
WITH codes AS (
    SELECT codice_fiscale_beneficiario, count(*) AS row_count
    FROM aiuti
    WHERE codice_fiscale_beneficiario IS NOT NULL
    GROUP BY ALL
),
cleaned AS (
    SELECT *,
           translate(replace(codice_fiscale_beneficiario, ' ', ''),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS compact,
           if(compact LIKE 'IT%' AND length(compact) IN (13, 18), compact[3:], compact) AS bare,
           if(regexp_full_match(bare, '[0-9]{8,10}'), lpad(bare, 11, '0'), bare) AS normalized
    FROM codes
),
weighted AS (
    SELECT *, [try_cast(normalized[i] AS INTEGER) * (2 - i % 2) FOR i IN range(1, 12)] AS terms
    FROM cleaned
)
SELECT codice_fiscale_beneficiario, normalized,
       CASE WHEN regexp_full_match(normalized, '[0-9]{11}')
            THEN if(list_sum([t // 10 + t % 10 FOR t IN terms]) % 10 = 0,
                    'company', 'bad_check_digit')
            WHEN regexp_full_match(normalized, '[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]')
            THEN 'person'
            WHEN normalized = '' THEN 'empty'
            ELSE 'malformed' END AS status,
       row_count
FROM weighted
