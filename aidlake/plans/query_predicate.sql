-- The aids that meet the default condition.
SELECT *
FROM aiuti
WHERE anno BETWEEN 2020 AND 2022
  AND des_tipo_beneficiario <> 'Microimpresa'
  AND NOT contains(titolo_progetto, 'from')
