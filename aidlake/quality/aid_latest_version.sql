-- Each grant's greatest row in its last file. In content, null sorts before any text.
WITH publications AS (
    SELECT *, list_transform([
            titolo_misura, des_tipo_misura, base_giuridica_nazionale, codice_fiscale_beneficiario,
            denominazione_beneficiario, titolo_progetto, descrizione_progetto, cup,
            regione_beneficiario, des_tipo_beneficiario, data_concessione
        ], lambda value: coalesce('+' || value, '')) AS content
    FROM aiuti
    WHERE car IS NOT NULL AND cor IS NOT NULL
)
SELECT * EXCLUDE (content), count(*) OVER (PARTITION BY car, cor) AS publications
FROM publications
QUALIFY 1 = row_number() OVER (
    PARTITION BY car, cor ORDER BY file_source DESC, content DESC, anno DESC
)
