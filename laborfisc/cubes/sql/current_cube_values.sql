SELECT tabela_id, coordinates, nivel, territorio, periodo, variavel, sexo_cod, cell['MN'] AS unidade, valor, file_id
FROM ${addressed_cells}
QUALIFY row_number() OVER (PARTITION BY tabela_id, coordinates ORDER BY valor IS NULL, file_id DESC, pos DESC) = 1
