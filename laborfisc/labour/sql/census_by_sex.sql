SELECT tabela_id, nivel, territorio, variavel, categoria,
       last(valor ORDER BY file_id, pos) FILTER (sexo = 'Masculino') AS valor_masculino,
       last(valor ORDER BY file_id, pos) FILTER (sexo = 'Feminino') AS valor_feminino,
       valor_feminino / nullif(valor_masculino, 0) * 100 AS women_per_100_men
FROM ${addressed_cells}
WHERE file_name IN ('censo_10264.json', 'censo_10266.json', 'censo_10268.json')
  AND periodo = '2022' AND sexo IS NOT NULL AND valor IS NOT NULL
GROUP BY tabela_id, nivel, territorio, variavel, categoria
