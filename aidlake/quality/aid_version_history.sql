-- A version starts at each file whose greatest row differs from that of the file before.
WITH publications AS (
    SELECT *, list_transform([
            titolo_misura, des_tipo_misura, base_giuridica_nazionale, codice_fiscale_beneficiario,
            denominazione_beneficiario, titolo_progetto, descrizione_progetto, cup,
            regione_beneficiario, des_tipo_beneficiario, data_concessione
        ], lambda value: coalesce('+' || value, '')) AS content
    FROM aiuti
    WHERE car IS NOT NULL AND cor IS NOT NULL
),
per_file AS (
    FROM publications
    QUALIFY 1 = row_number() OVER (PARTITION BY car, cor, file_source ORDER BY content DESC)
),
starts AS (
    FROM per_file
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY car, cor ORDER BY file_source)
)
SELECT * EXCLUDE (content, anno, file_source),
       (row_number() OVER in_order)::INTEGER AS version_no,
       file_source AS from_file, lead(file_source) OVER in_order AS until_file
FROM starts
WINDOW in_order AS (PARTITION BY car, cor ORDER BY file_source)
