-- The grants with more than one row.
WITH publications AS (
    SELECT *, list_transform([
            titolo_misura, des_tipo_misura, base_giuridica_nazionale, codice_fiscale_beneficiario,
            denominazione_beneficiario, titolo_progetto, descrizione_progetto, cup,
            regione_beneficiario, des_tipo_beneficiario, data_concessione
        ], lambda value: coalesce('+' || value, '')) AS content
    FROM aiuti
    WHERE car IS NOT NULL AND cor IS NOT NULL
)
SELECT car, cor, count(*) AS row_count, count(DISTINCT file_source) AS files,
       count(DISTINCT anno) AS years, count(DISTINCT content) AS variants,
       min(file_source) AS first_file, max(file_source) AS last_file
FROM publications
GROUP BY car, cor
HAVING count(*) > 1
