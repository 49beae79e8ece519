-- States of the first load are numbered before those that only the second brings.
WITH facts AS ${build_revenue_warehouse}, keys AS (
    SELECT sk_localidade, row_number() OVER (ORDER BY min(sk_tempo) > 20231201, sk_localidade)::INT AS key
    FROM facts GROUP BY sk_localidade
)
SELECT sk_tempo, sigla_uf, sk_tributo, key AS sk_localidade, count(*) AS n_facts,
       sum(valor)::DECIMAL(28, 2) AS total, if(sk_tempo < 20231001, 1, 2) AS load_no
FROM facts JOIN keys USING (sk_localidade)
GROUP BY sk_tempo, sigla_uf, sk_tributo, key
