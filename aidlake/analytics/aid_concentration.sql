-- Inequality of the positive yearly totals x, ranked i of n.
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
ranked AS (
    SELECT anno, round(sum(if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)), 2) AS x,
           row_number() OVER (PARTITION BY anno ORDER BY x) AS i,
           count(*) OVER (PARTITION BY anno) AS n
    FROM tied
    GROUP BY anno, beneficiary
    HAVING x > 0
)
SELECT anno, n AS beneficiaries, sum(x) AS aid_element,
       sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini,
       sum(x * x) / (sum(x) * sum(x)) AS hhi,
       sum(x) FILTER (i > n - (n + 99) // 100) / sum(x) AS top_percent_share
FROM ranked
GROUP BY anno, n
