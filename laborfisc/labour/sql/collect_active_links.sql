SELECT ano, sigla_uf, sexo, idade, nullif(cbo_2002, '') AS cbo_2002,
       nullif(cnae_2_subclasse, '') AS cnae_2_subclasse, valor_remuneracao_media,
       grau_instrucao_apos_2005
FROM links
WHERE ano BETWEEN 2020 AND 2025 AND sigla_uf IN ('PR', 'SC', 'RS') AND vinculo_ativo_3112 = '1'
