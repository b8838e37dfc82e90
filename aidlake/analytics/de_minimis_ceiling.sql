-- Each de minimis instrument counts once per beneficiary, on its earliest date.
WITH aids AS (
    SELECT *,
           nullif(codice_fiscale_beneficiario, '') AS beneficiary,
           try_cast(regexp_extract(data_concessione, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day,
           if(year(day) > 0, day, NULL) AS grant_date
    FROM aiuti
    WHERE car IS NOT NULL AND cor IS NOT NULL AND beneficiary IS NOT NULL AND grant_date IS NOT NULL
),
tied AS (
    SELECT beneficiary, s.*, min(grant_date) AS grant_date
    FROM aids a
    JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    JOIN strumenti s ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
    WHERE contains(lower(des_regolamento), 'de minimis')
    GROUP BY ALL
),
days AS (
    SELECT beneficiary, grant_date,
           sum(if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)) AS amount
    FROM tied
    GROUP BY ALL
)
SELECT d.beneficiary, d.grant_date, round(d.amount, 2) AS day_total,
       round(sum(earlier.amount), 2) AS window_total
FROM days d
JOIN days earlier
  ON earlier.beneficiary = d.beneficiary AND d.grant_date - earlier.grant_date BETWEEN 0 AND 1094
GROUP BY ALL
HAVING window_total > 200000
