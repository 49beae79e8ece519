SELECT uf_cod, uf_nome, periodo,
       avg(valor) FILTER (sexo = 'Feminino') AS salario_feminino,
       avg(valor) FILTER (sexo = 'Masculino') AS salario_masculino,
       round_even((salario_masculino - salario_feminino) / nullif(salario_feminino, 0) * 100 * 100, 0)
           / 100 AS gap_pct
FROM ${silver_survey}
WHERE tabela_id = '5436' AND COLUMNS(['uf_cod', 'uf_nome', 'periodo', 'sexo', 'valor']) IS NOT NULL
GROUP BY uf_cod, uf_nome, periodo
