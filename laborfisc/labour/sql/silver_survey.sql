SELECT tabela_id, TRY_CAST(uf_cod AS INT) AS uf_cod, uf_nome,
       TRY_CAST(regiao_cod AS INT) AS regiao_cod, regiao_nome, TRY_CAST(periodo AS INT) AS periodo,
       sexo_cod, sexo, valor
FROM ${cube_cells}
WHERE regexp_full_match(file_name, 'pnad_.*[.]json')
