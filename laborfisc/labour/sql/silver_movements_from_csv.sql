SELECT file_name, TRY_CAST(field['ano'] AS INT) AS ano, TRY_CAST(field['mes'] AS INT) AS mes,
       field['sigla_uf'] AS sigla_uf,
       CASE TRY_CAST(field['sexo'] AS INT) WHEN 1 THEN 'Masculino' WHEN 3 THEN 'Feminino' END AS sexo,
       TRY_CAST(field['grau_instrucao'] AS INT) AS grau_instrucao,
       field['cbo_2002'] AS cbo_2002, field['cnae_2_subclasse'] AS cnae_2_subclasse,
       TRY_CAST(field['tipo_movimentacao'] AS INT) AS tipo_movimentacao,
       TRY_CAST(field['saldo_movimentacao'] AS INT) AS saldo_movimentacao,
       TRY_CAST(field['salario_mensal'] AS DECIMAL(18, 2)) AS salario_mensal, band AS faixa_etaria
FROM ${checked_extract_lines} LEFT JOIN ${age_bands} ON idade = TRY_CAST(field['idade'] AS INT)
WHERE source = 'movements' AND flaw IS NULL
