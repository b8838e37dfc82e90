-- The aids that mention each policy keyword, and their distinct instruments.
WITH keywords AS (
    SELECT unnest(['fotovoltaico', 'digitale', 'intelligenza artificiale', 'ricerca', 'liquidità'])
        AS keyword
),
mentions AS (
    SELECT DISTINCT keyword, anno, car, cor
    FROM aiuti
    JOIN keywords
      ON contains(lower(titolo_progetto), keyword) OR contains(lower(descrizione_progetto), keyword)
    WHERE car IS NOT NULL AND cor IS NOT NULL
),
tied AS (
    SELECT DISTINCT keyword, s.*
    FROM mentions a
    JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    JOIN strumenti s ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
)
SELECT keyword, anno, aids,
       sum(if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)) AS aid_element
FROM (SELECT keyword, anno, count(*) AS aids FROM mentions GROUP BY ALL)
LEFT JOIN tied USING (keyword, anno)
GROUP BY ALL
