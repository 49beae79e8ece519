SELECT sigla_uf, ano, escolaridade, ordem,
       sum(wage) FILTER (sexo = 'Feminino')::DOUBLE / count(*) FILTER (sexo = 'Feminino') AS salario_feminino,
       sum(wage) FILTER (sexo = 'Masculino')::DOUBLE / count(*) FILTER (sexo = 'Masculino') AS salario_masculino,
       round_even((salario_masculino - salario_feminino) / nullif(salario_feminino, 0) * 100 * 100, 0)
           / 100 AS gap_pct
FROM ${labelled_links}
WHERE COLUMNS(['sigla_uf', 'sexo', 'education', 'wage']) IS NOT NULL
GROUP BY sigla_uf, ano, escolaridade, ordem
