-- One row per year and distinct aid row; repeated rows multiply the sums.
SELECT car, titolo_misura, des_tipo_misura, titolo_progetto, descrizione_progetto,
       data_concessione, cup, denominazione_beneficiario, codice_fiscale_beneficiario,
       des_tipo_beneficiario, regione_beneficiario, file_source, cor,
       coalesce(sum(importo_nominale), 0) AS importo_nominale_totale,
       coalesce(sum(elemento_di_aiuto), 0) AS elemento_di_aiuto_totale,
       count(DISTINCT [c.id_componente_aiuto]) AS num_componenti,
       count(cod_strumento) AS num_strumenti,
       coalesce(string_agg(DISTINCT cod_strumento, '|' ORDER BY cod_strumento), '')
           AS cod_strumenti,
       coalesce(string_agg(DISTINCT settore_attivita, '|' ORDER BY settore_attivita), '')
           AS settori_attivita,
       a.anno
FROM aiuti a
LEFT JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
LEFT JOIN strumenti s ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
GROUP BY ALL
