-- Grant dates written year first or day first, in the years 1900 to 2099.
WITH candidates AS (
    SELECT *, regexp_matches(data_concessione, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS is_iso,
           replace(data_concessione, '/', '') AS digits,
           try_cast(CASE
               WHEN is_iso THEN data_concessione[:10]
               WHEN regexp_full_match(data_concessione, '[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{8}')
               THEN digits[5:8] || '-' || digits[3:4] || '-' || digits[1:2]
           END AS DATE) AS day,
           if(year(day) BETWEEN 1900 AND 2099, day, NULL) AS grant_date
    FROM aiuti
)
SELECT car, cor, data_concessione, anno, grant_date,
       CASE WHEN coalesce(data_concessione, '') = '' THEN 'missing'
            WHEN grant_date IS NULL THEN 'invalid'
            WHEN is_iso THEN 'iso'
            ELSE 'day_first' END AS date_form,
       coalesce(year(grant_date) <> anno, false) AS misfiled
FROM candidates
