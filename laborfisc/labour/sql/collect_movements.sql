SELECT ano, mes, sigla_uf, sexo, idade, grau_instrucao, nullif(cbo_2002, '') AS cbo_2002,
       nullif(cnae_2_subclasse, '') AS cnae_2_subclasse, tipo_movimentacao, saldo_movimentacao,
       salario_mensal
FROM movements
WHERE ano BETWEEN 2020 AND 2025 AND sigla_uf IN ('PR', 'SC', 'RS')
