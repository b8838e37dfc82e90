-- Each code's most used label; ties go to the least.
WITH uses (kind, code, text) AS (
    SELECT 'misura', car, titolo_misura FROM aiuti UNION ALL
    SELECT 'procedimento', cod_procedimento, des_procedimento FROM componenti UNION ALL
    SELECT 'regolamento', cod_regolamento, des_regolamento FROM componenti UNION ALL
    SELECT 'obiettivo', cod_obiettivo, des_obiettivo FROM componenti UNION ALL
    SELECT 'strumento', cod_strumento, des_strumento FROM strumenti
)
SELECT kind, code, first(text ORDER BY n DESC, text) FILTER (text <> '') AS label,
       count(*) FILTER (text <> '') AS labels, sum(n)::BIGINT AS row_count
FROM (SELECT *, count(*) AS n FROM uses WHERE code <> '' GROUP BY ALL)
GROUP BY kind, code
