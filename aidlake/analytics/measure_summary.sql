-- Each measure's aid values in ascending order, read at fixed positions.
WITH aids AS (
    SELECT *,
           nullif(codice_fiscale_beneficiario, '') AS beneficiary
    FROM aiuti
    WHERE car IS NOT NULL AND cor IS NOT NULL
),
tied AS (
    SELECT DISTINCT car, cor, s.*
    FROM aids a
    JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    JOIN strumenti s ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
),
valued AS (
    SELECT car, sum(if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)) AS value
    FROM (SELECT DISTINCT anno, car, cor FROM aids) LEFT JOIN tied USING (anno, car, cor)
    GROUP BY anno, car, cor
),
measures AS (
    SELECT car, count(*) AS n, sum(value) AS aid_element, list(value ORDER BY value) AS sorted
    FROM valued
    GROUP BY car
)
SELECT car, n AS aids, beneficiaries, aid_element,
       sorted[(n + 1) // 2] AS median_aid, sorted[(9 * n + 9) // 10] AS p90_aid,
       sorted[n] AS max_aid
FROM measures
JOIN (SELECT car, count(DISTINCT beneficiary) AS beneficiaries FROM aids GROUP BY car) USING (car)
