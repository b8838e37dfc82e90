-- Grants at most 30 days after the one before, for the same beneficiary and measure.
WITH aids AS (
    SELECT *,
           nullif(codice_fiscale_beneficiario, '') AS beneficiary,
           try_cast(regexp_extract(data_concessione, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day,
           if(year(day) > 0, day, NULL) AS grant_date
    FROM aiuti
    WHERE car IS NOT NULL AND cor IS NOT NULL AND beneficiary IS NOT NULL AND grant_date IS NOT NULL
)
SELECT *, lag(cor) OVER in_order AS previous_cor,
       (grant_date - lag(grant_date) OVER in_order)::INTEGER AS days_between
FROM (SELECT beneficiary, car, cor, min(grant_date) AS grant_date FROM aids GROUP BY ALL)
WINDOW in_order AS (PARTITION BY beneficiary, car ORDER BY grant_date, cor)
QUALIFY days_between <= 30
