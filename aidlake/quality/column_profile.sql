-- Counts over every text cell of the three tables.
WITH cells AS (
    SELECT 'aiuti' AS table_name, anno, column_name, value
    FROM aiuti UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (anno))))
    UNION ALL
    SELECT 'componenti', anno, column_name, value
    FROM componenti UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (anno))))
    UNION ALL
    SELECT 'strumenti', anno, column_name, value
    FROM strumenti UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (id_componente_aiuto, cod_strumento, des_strumento)
    )
)
SELECT table_name, anno, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS nulls, count(*) FILTER (value = '') AS empties,
       count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
FROM cells
GROUP BY ALL
