-- The aid element of all instrument rows per year.
SELECT anno, sum(elemento_di_aiuto) AS total FROM strumenti GROUP BY anno ORDER BY anno
