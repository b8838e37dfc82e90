-- Beneficiaries by their first year of grant and each year of grant.
WITH dated AS (
    SELECT nullif(codice_fiscale_beneficiario, '') AS beneficiary,
           try_cast(regexp_extract(data_concessione, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day,
           if(year(day) > 0, day, NULL) AS grant_date
    FROM aiuti
    WHERE beneficiary IS NOT NULL AND grant_date IS NOT NULL
),
active AS (
    SELECT DISTINCT beneficiary, year(grant_date)::INTEGER AS grant_year,
           min(grant_year) OVER (PARTITION BY beneficiary) AS cohort_year
    FROM dated
),
sizes AS (
    SELECT cohort_year, count(DISTINCT beneficiary) AS cohort_size FROM active GROUP BY cohort_year
)
SELECT cohort_year, grant_year, count(*) AS beneficiaries, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN sizes USING (cohort_year)
GROUP BY cohort_year, grant_year, cohort_size
