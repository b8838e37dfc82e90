-- Pairs of measures with three or more common beneficiaries.
WITH uses AS (
    SELECT car, codice_fiscale_beneficiario, count(*) OVER (PARTITION BY car) AS size
    FROM aiuti
    WHERE car IS NOT NULL AND codice_fiscale_beneficiario <> ''
    GROUP BY car, codice_fiscale_beneficiario
)
SELECT a.car AS car_a, b.car AS car_b, count(*) AS shared,
       a.size AS beneficiaries_a, b.size AS beneficiaries_b,
       shared / (a.size + b.size - shared) AS jaccard
FROM uses a JOIN uses b USING (codice_fiscale_beneficiario)
WHERE a.car < b.car
GROUP BY a.car, b.car, a.size, b.size
HAVING shared >= 3
