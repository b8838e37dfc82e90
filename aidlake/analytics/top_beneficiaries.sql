-- The first hundred beneficiaries of each year by aid element.
WITH aids AS (
    SELECT *,
           nullif(codice_fiscale_beneficiario, '') AS beneficiary
    FROM aiuti
    WHERE car IS NOT NULL AND cor IS NOT NULL AND beneficiary IS NOT NULL
),
tied AS (
    SELECT DISTINCT beneficiary, s.*
    FROM aids a
    JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    JOIN strumenti s ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
),
totals AS (
    SELECT anno, beneficiary, aids,
           round(sum(if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)), 2) AS aid_element
    FROM (SELECT anno, beneficiary, count(DISTINCT (car, cor)) AS aids FROM aids GROUP BY ALL)
    LEFT JOIN tied USING (anno, beneficiary)
    GROUP BY ALL
)
SELECT anno,
       (row_number() OVER (PARTITION BY anno ORDER BY aid_element DESC, beneficiary))::INTEGER
           AS place,
       beneficiary, aids, aid_element
FROM totals
QUALIFY place <= 100
