WITH benchmarks AS (
    SELECT ano + 1 AS ano, id_municipio, cbo_2002, avg(wage)::DOUBLE AS benchmark
    FROM ${labelled_links}
    WHERE wage > 0 AND id_municipio <> ''
    GROUP BY ALL
)
SELECT ano, sigla_uf, sexo, count(*) AS n_hires, count(benchmark) AS n_matched,
       avg(salario_mensal::DOUBLE / benchmark) AS mean_ratio
FROM ${labelled_movements} LEFT JOIN benchmarks USING (ano, id_municipio, cbo_2002)
WHERE saldo_movimentacao = 1 AND salario_mensal > 0 AND sigla_uf IS NOT NULL AND sexo IS NOT NULL
GROUP BY ALL
