-- Projects with two or more measures, and their distinct instruments.
WITH aids AS (
    SELECT *,
           nullif(codice_fiscale_beneficiario, '') AS beneficiary
    FROM aiuti
    WHERE car IS NOT NULL AND cor IS NOT NULL AND regexp_full_match(cup, '[A-Z0-9]{15}')
),
tied AS (
    SELECT DISTINCT cup, s.*
    FROM aids a
    JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    JOIN strumenti s ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
),
amounts AS (
    SELECT cup,
           sum(if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)) AS element_sum,
           sum(if(isfinite(importo_nominale), importo_nominale, 0)) AS nominal_sum
    FROM tied
    GROUP BY cup
)
SELECT cup, count(DISTINCT car) AS measures, count(DISTINCT (anno, car, cor)) AS aids,
       count(DISTINCT beneficiary) AS beneficiaries,
       coalesce(max(element_sum), 0) AS aid_element, coalesce(max(nominal_sum), 0) AS nominal
FROM aids LEFT JOIN amounts USING (cup)
GROUP BY cup
HAVING measures > 1
