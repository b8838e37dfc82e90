-- Distinct instruments with two positive amounts, per year and kind.
SELECT anno, cod_strumento, count(*) AS instruments,
       sum(elemento_di_aiuto) AS aid_element, sum(importo_nominale) AS nominal,
       aid_element / nominal AS intensity,
       aid_element / sum(aid_element) OVER (PARTITION BY anno) AS year_share
FROM (SELECT DISTINCT * FROM strumenti)
WHERE isfinite(elemento_di_aiuto) AND elemento_di_aiuto > 0
  AND isfinite(importo_nominale) AND importo_nominale > 0
GROUP BY anno, cod_strumento
