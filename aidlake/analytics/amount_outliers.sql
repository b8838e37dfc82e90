-- Amounts above 20 times the median of a measure and instrument with 20 or more amounts.
WITH pairs AS (
    SELECT DISTINCT car_aiuto, s.*
    FROM strumenti s JOIN componenti USING (anno, id_componente_aiuto)
    WHERE car_aiuto IS NOT NULL AND cod_strumento IS NOT NULL
      AND isfinite(importo_nominale) AND importo_nominale > 0
),
usual AS (
    SELECT car_aiuto, cod_strumento, count(*) AS group_size,
           list(importo_nominale ORDER BY importo_nominale)[(count(*) + 1) // 2] AS group_median
    FROM pairs
    GROUP BY ALL
)
SELECT car_aiuto, cod_strumento, anno, id_componente_aiuto, importo_nominale,
       group_median, group_size
FROM pairs JOIN usual USING (car_aiuto, cod_strumento)
WHERE group_size >= 20 AND importo_nominale > 20 * group_median
