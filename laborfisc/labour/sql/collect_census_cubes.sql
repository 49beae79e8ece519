SELECT file_id, pos, tabela_id, nivel, uf_cod, variavel, sexo_cod, v
FROM ${cube_cells} JOIN ${cube_catalog} USING (tabela_id)
WHERE file_name IN ('censo_10264.json', 'censo_10266.json', 'censo_10268.json')
  AND readable AND periodo = '2022'
  AND if(nivel = 'n3', nc = '3' AND uf_cod IN ('41', '42', '43'), nc = '1')
  AND (classificacoes NOT LIKE '%/c2/%' OR sexo_cod IN ('4', '5'))
