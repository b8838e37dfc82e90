-- One row per aid in which each distinct instrument counts once.
WITH aids AS (
    SELECT *
    FROM aiuti
    WHERE car IS NOT NULL AND cor IS NOT NULL
),
tied AS (
    SELECT DISTINCT car, cor, s.*
    FROM aids a
    JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    JOIN strumenti s ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
),
instruments AS (
    SELECT anno, car, cor,
           sum(if(isfinite(importo_nominale), importo_nominale, 0)) AS nominal,
           sum(if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)) AS aid_element,
           count(cod_strumento) AS coded,
           string_agg(DISTINCT cod_strumento, '|' ORDER BY cod_strumento) AS codes
    FROM tied
    GROUP BY ALL
),
components AS (
    SELECT anno, car_aiuto AS car, cor_aiuto AS cor, count(DISTINCT id_componente_aiuto) AS ids,
           string_agg(DISTINCT settore_attivita, '|' ORDER BY settore_attivita) AS sectors
    FROM componenti
    GROUP BY ALL
)
SELECT anno, car, cor,
       coalesce(nominal, 0) AS importo_nominale_totale,
       coalesce(aid_element, 0) AS elemento_di_aiuto_totale,
       coalesce(ids, 0) AS num_componenti, coalesce(coded, 0) AS num_strumenti,
       coalesce(codes, '') AS cod_strumenti, coalesce(sectors, '') AS settori_attivita
FROM (SELECT DISTINCT anno, car, cor FROM aids)
LEFT JOIN components USING (anno, car, cor)
LEFT JOIN instruments USING (anno, car, cor)
