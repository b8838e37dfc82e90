-- Aids left-joined to components and instruments within the year.
SELECT a.anno, car, cor, codice_fiscale_beneficiario, regione_beneficiario, data_concessione,
       file_source, c.id_componente_aiuto, cod_regolamento, cod_obiettivo, settore_attivita,
       cod_strumento, elemento_di_aiuto, importo_nominale
FROM aiuti a
LEFT JOIN componenti c ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
LEFT JOIN strumenti s ON s.anno = c.anno AND s.id_componente_aiuto = c.id_componente_aiuto
