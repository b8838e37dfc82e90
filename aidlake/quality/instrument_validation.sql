-- The instrument rows that break a plausibility rule.
WITH checked AS (
    SELECT *, isfinite(elemento_di_aiuto) AND isfinite(importo_nominale) AS finite,
           [
               if(coalesce(id_componente_aiuto, '') = '', 'missing_component', NULL),
               if(coalesce(cod_strumento, '') = '', 'missing_code', NULL),
               if(NOT finite, 'not_finite', NULL),
               if(finite AND least(elemento_di_aiuto, importo_nominale) < 0, 'negative', NULL),
               if(finite AND 0 IN (elemento_di_aiuto, importo_nominale), 'zero', NULL),
               if(finite AND importo_nominale > 0 AND elemento_di_aiuto > importo_nominale,
                  'element_above_nominal', NULL)
           ] AS outcomes
    FROM strumenti
)
SELECT * EXCLUDE (finite, outcomes), [rule FOR rule IN outcomes IF rule IS NOT NULL] AS reasons
FROM checked
WHERE list_count(outcomes) > 0
