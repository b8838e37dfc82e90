-- Distinct aids, beneficiaries and instruments per year, regulation and objective.
WITH granted AS (
    SELECT c.*, nullif(codice_fiscale_beneficiario, '') AS beneficiary,
           {'anno': c.anno, 'regulation': cod_regolamento, 'objective': cod_obiettivo} AS cell
    FROM componenti c
    JOIN aiuti a ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
),
amounts AS (
    SELECT cell,
           sum(if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)) AS element_sum,
           sum(if(isfinite(importo_nominale), importo_nominale, 0)) AS nominal_sum
    FROM (SELECT DISTINCT cell, s.* FROM granted JOIN strumenti s USING (anno, id_componente_aiuto))
    GROUP BY cell
)
SELECT anno, cod_regolamento, cod_obiettivo,
       count(DISTINCT (car_aiuto, cor_aiuto)) AS aids, count(DISTINCT beneficiary) AS beneficiaries,
       coalesce(max(element_sum), 0) AS aid_element, coalesce(max(nominal_sum), 0) AS nominal
FROM granted LEFT JOIN amounts ON granted.cell IS NOT DISTINCT FROM amounts.cell
GROUP BY ALL
