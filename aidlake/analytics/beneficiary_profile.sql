-- Each beneficiary's last name, aids, dates and distinct instruments.
WITH aids AS (
    SELECT *,
           nullif(codice_fiscale_beneficiario, '') AS beneficiary,
           try_cast(regexp_extract(data_concessione, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day,
           if(year(day) > 0, day, NULL) AS grant_date
    FROM aiuti
    WHERE car IS NOT NULL AND cor IS NOT NULL AND beneficiary IS NOT NULL
),
tied AS (
    SELECT DISTINCT beneficiary, s.*
    FROM aids a
    JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    JOIN strumenti s ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
),
amounts AS (
    SELECT beneficiary,
           sum(if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)) AS element_sum,
           sum(if(isfinite(importo_nominale), importo_nominale, 0)) AS nominal_sum
    FROM tied
    GROUP BY beneficiary
)
SELECT beneficiary,
       last(denominazione_beneficiario ORDER BY file_source, denominazione_beneficiario)
           FILTER (denominazione_beneficiario <> '') AS name,
       count(DISTINCT (anno, car, cor)) AS aids, count(DISTINCT car) AS measures,
       min(grant_date) AS first_grant, max(grant_date) AS last_grant,
       coalesce(max(element_sum), 0) AS aid_element, coalesce(max(nominal_sum), 0) AS nominal
FROM aids LEFT JOIN amounts USING (beneficiary)
GROUP BY beneficiary
