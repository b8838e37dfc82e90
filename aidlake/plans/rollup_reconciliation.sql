-- Each instrument row enters the roll-up m times, once per component row and aid row it joins.
WITH pairs AS (
    SELECT c.anno, id_componente_aiuto, count(*) AS pairs
    FROM componenti c
    JOIN aiuti a ON c.anno = a.anno AND c.car_aiuto = a.car AND c.cor_aiuto = a.cor
    GROUP BY ALL
),
weighted AS (
    SELECT anno, coalesce(pairs, 0) AS m,
           if(isfinite(elemento_di_aiuto), elemento_di_aiuto, 0) AS amount
    FROM strumenti LEFT JOIN pairs USING (anno, id_componente_aiuto)
)
SELECT anno, sum(amount) AS stored_total,
       count(*) FILTER (m = 0) AS unreached_rows, sum(if(m = 0, amount, 0)) AS unreached_total,
       count(*) FILTER (m > 1) AS multiplied_rows, sum(if(m > 1, amount * (m - 1), 0)) AS inflation,
       sum(amount * m) AS rollup_total
FROM weighted
GROUP BY anno
