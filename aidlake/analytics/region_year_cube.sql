-- Every aid row goes into its eight cells; each cell counts what it holds once.
WITH placed AS (
    SELECT aiuti.*, nullif(codice_fiscale_beneficiario, '') AS beneficiary,
           {
               'level': level::INTEGER,
               'anno': if(level & 4 = 0, anno, NULL),
               'region': if(level & 2 = 0, regione_beneficiario, NULL),
               'size': if(level & 1 = 0, des_tipo_beneficiario, NULL)
           } AS cell
    FROM aiuti, range(8) levels (level)
    WHERE car IS NOT NULL AND cor IS NOT NULL
),
tied AS (
    SELECT DISTINCT cell, s.*
    FROM placed a
    JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    JOIN strumenti s ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
),
amounts AS (
    SELECT cell AS valued_cell,
           sum(if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)) AS element_sum,
           sum(if(isfinite(importo_nominale), importo_nominale, 0)) AS nominal_sum
    FROM tied
    GROUP BY cell
)
SELECT cell.level, cell.anno, cell.region AS regione_beneficiario,
       cell.size AS des_tipo_beneficiario,
       count(DISTINCT (placed.anno, car, cor)) AS aids,
       count(DISTINCT beneficiary) AS beneficiaries,
       coalesce(max(element_sum), 0) AS aid_element, coalesce(max(nominal_sum), 0) AS nominal
FROM placed LEFT JOIN amounts ON cell IS NOT DISTINCT FROM valued_cell
GROUP BY cell
