SELECT file_id, pos, tabela_id, territorio, periodo, variavel, sexo_cod, v
FROM ${survey_cells_in_scope}
