-- Each grant's least delay in calendar months, summarised per year and region.
WITH aids AS (
    SELECT *,
           try_cast(regexp_extract(data_concessione, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day,
           if(year(day) > 0, day, NULL) AS grant_date
    FROM aiuti
    WHERE car IS NOT NULL AND cor IS NOT NULL AND grant_date IS NOT NULL
),
delays AS (
    SELECT anno, regione_beneficiario, car, cor,
           min((file_source[7:10]::INTEGER - year(grant_date)) * 12
               + file_source[12:13]::INTEGER - month(grant_date))::INTEGER AS delay
    FROM aids
    WHERE regexp_full_match(file_source, 'aiuti_[0-9]{4}_(0[1-9]|1[0-2])\.xml')
    GROUP BY ALL
)
SELECT anno, regione_beneficiario, count(*) AS aids, count(*) FILTER (delay > 3) AS late_aids,
       avg(delay) AS mean_months,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_months, max(delay) AS max_months
FROM delays
GROUP BY ALL
