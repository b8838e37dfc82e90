-- The default statement: each kind of instrument's share of a region's nominal amounts.
WITH tied AS (
    SELECT DISTINCT regione_beneficiario, s.*
    FROM aiuti a
    JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    JOIN strumenti s ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
)
SELECT regione_beneficiario, cod_strumento,
       count(*) AS instruments, sum(importo_nominale) AS nominal,
       nominal / sum(nominal) OVER (PARTITION BY regione_beneficiario) AS regional_share
FROM tied
WHERE isfinite(importo_nominale) AND importo_nominale > 0
GROUP BY regione_beneficiario, cod_strumento
