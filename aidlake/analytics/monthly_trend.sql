-- Aid per region and month of grant, beside its earlier months.
WITH aids AS (
    SELECT *,
           try_cast(regexp_extract(data_concessione, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day,
           if(year(day) > 0, day, NULL) AS grant_date,
           regione_beneficiario AS region, date_trunc('month', grant_date) AS month
    FROM aiuti
    WHERE car IS NOT NULL AND cor IS NOT NULL AND grant_date IS NOT NULL
),
tied AS (
    SELECT DISTINCT region, month, s.*
    FROM aids a
    JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    JOIN strumenti s ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
),
months AS (
    SELECT region, month, count(DISTINCT (anno, car, cor)) AS aids,
           (
               SELECT coalesce(sum(if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)), 0)
               FROM tied t
               WHERE t.region IS NOT DISTINCT FROM a.region AND t.month = a.month
           ) AS aid_element
    FROM aids a
    GROUP BY region, month
)
SELECT m.region AS regione_beneficiario, strftime(m.month, '%Y-%m') AS grant_month,
       m.aids, m.aid_element,
       sum(m.aid_element) OVER (PARTITION BY m.region, year(m.month) ORDER BY m.month)
           AS year_to_date,
       earlier.aid_element AS year_before
FROM months m
LEFT JOIN months earlier
  ON earlier.region IS NOT DISTINCT FROM m.region AND earlier.month = m.month - INTERVAL 1 YEAR
