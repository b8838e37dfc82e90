-- Each year of aids, with the number of rows that every table has for it.
SELECT anno, count(*) AS aiuti,
       (SELECT count(*) FROM componenti c WHERE c.anno = a.anno) AS componenti,
       (SELECT count(*) FROM strumenti s WHERE s.anno = a.anno) AS strumenti,
       count(DISTINCT file_source) AS file_names
FROM aiuti a
GROUP BY anno
ORDER BY anno
