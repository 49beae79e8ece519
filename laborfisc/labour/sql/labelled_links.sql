-- Active employment links with every label that the analyses group by.
SELECT ano, sigla_uf, id_municipio, idade, band, setor, grau_instrucao_apos_2005 AS education,
       valor_remuneracao_media AS wage,
       CASE sexo WHEN 1 THEN 'Masculino' WHEN 2 THEN 'Feminino' END AS sexo,
       nullif(cbo_2002, '') AS cbo_2002, nullif(cnae_2_subclasse, '') AS cnae_2_subclasse,
       CASE WHEN education BETWEEN 1 AND 11 THEN [1, 2, 2, 2, 3, 4, 5, 6, 7, 8, 8][education]
            ELSE 9 END AS ordem,
       ['Analfabeto', 'Fund. incompleto', 'Fund. completo', 'Médio incompleto', 'Médio completo',
        'Superior incompleto', 'Superior completo', 'Pós-graduação'][ordem] AS escolaridade
FROM links
LEFT JOIN ${age_bands} USING (idade)
LEFT JOIN ${industry_sectors} USING (cnae_2_subclasse)
WHERE vinculo_ativo_3112 = '1'
