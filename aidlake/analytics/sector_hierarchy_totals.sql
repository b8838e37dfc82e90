-- Each component counts under every prefix of its sector.
WITH split AS (
    SELECT anno, id_componente_aiuto,
           if(regexp_full_match(settore_attivita, '[A-Za-z](\.[0-9]+){0,2}'),
              string_split(upper(settore_attivita), '.'), ['unknown']) AS parts
    FROM componenti
    WHERE id_componente_aiuto IS NOT NULL
),
placed AS (
    SELECT DISTINCT anno, id_componente_aiuto, array_to_string(parts[:n], '.') AS sector, n
    FROM split JOIN range(1, 4) depths (n) ON n <= len(parts)
)
SELECT anno, sector, n::INTEGER AS depth, count(DISTINCT id_componente_aiuto) AS components,
       sum(if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0)) AS aid_element,
       sum(if(isfinite(importo_nominale), importo_nominale, 0)) AS nominal
FROM placed LEFT JOIN (SELECT DISTINCT * FROM strumenti) USING (anno, id_componente_aiuto)
GROUP BY ALL
