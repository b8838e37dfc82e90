-- Every broken link as a finding, counted per year.
WITH findings (anno, kind) AS (
    SELECT anno, '' FROM aiuti UNION ALL
    SELECT anno, '' FROM componenti UNION ALL
    SELECT anno, '' FROM strumenti UNION ALL
    SELECT anno, 'no key' FROM aiuti WHERE car IS NULL OR cor IS NULL
    UNION ALL
    SELECT anno, 'childless aid' FROM aiuti a
    ANTI JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    UNION ALL
    SELECT anno, 'orphan component' FROM componenti c
    ANTI JOIN aiuti a ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    UNION ALL
    SELECT anno, 'childless component' FROM componenti
    ANTI JOIN strumenti USING (anno, id_componente_aiuto)
    UNION ALL
    SELECT anno, 'orphan instrument' FROM strumenti
    ANTI JOIN componenti USING (anno, id_componente_aiuto)
    UNION ALL
    SELECT anno, 'shared id' FROM componenti
    WHERE id_componente_aiuto IS NOT NULL AND car_aiuto IS NOT NULL AND cor_aiuto IS NOT NULL
    GROUP BY anno, id_componente_aiuto
    HAVING count(DISTINCT (car_aiuto, cor_aiuto)) > 1
)
SELECT anno,
       count(*) FILTER (kind = 'no key') AS aids_without_key,
       count(*) FILTER (kind = 'childless aid') AS aids_without_component,
       count(*) FILTER (kind = 'orphan component') AS components_without_aid,
       count(*) FILTER (kind = 'childless component') AS components_without_instrument,
       count(*) FILTER (kind = 'orphan instrument') AS instruments_without_component,
       count(*) FILTER (kind = 'shared id') AS shared_component_ids
FROM findings
GROUP BY anno
