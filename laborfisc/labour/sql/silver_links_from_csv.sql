SELECT file_name, TRY_CAST(field['ano'] AS INT) AS ano, field['sigla_uf'] AS sigla_uf,
       CASE TRY_CAST(field['sexo'] AS INT) WHEN 1 THEN 'Masculino' WHEN 2 THEN 'Feminino' END AS sexo,
       TRY_CAST(field['idade'] AS INT) AS idade,
       field['cbo_2002'] AS cbo_2002, field['cnae_2_subclasse'] AS cnae_2_subclasse,
       TRY_CAST(field['valor_remuneracao_media'] AS DECIMAL(18, 2)) AS valor_remuneracao_media,
       TRY_CAST(field['grau_instrucao_apos_2005'] AS INT) AS grau_instrucao_apos_2005,
       band AS faixa_etaria_calculada
FROM ${checked_extract_lines}
LEFT JOIN ${age_bands} AS bands ON bands.idade = TRY_CAST(field['idade'] AS INT)
WHERE source = 'links' AND flaw IS NULL
