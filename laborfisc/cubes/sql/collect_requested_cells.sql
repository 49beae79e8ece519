WITH wanted AS (
    SELECT DISTINCT tabela_id, nivel, periodo::VARCHAR AS periodo, territorios, classificacoes
    FROM cube_requests JOIN ${request_period_spine} USING (request_id) JOIN ${validate_cube_requests} USING (request_id)
    WHERE status = 'ok'
)
SELECT DISTINCT file_id, pos, tabela_id, nivel, territorio, periodo, variavel, sexo_cod, v
FROM wanted JOIN ${addressed_cells} USING (tabela_id, nivel, periodo)
WHERE (territorios = 'all' OR nc = '1' OR list_contains(string_split(territorios, ','), territorio))
  AND (contains(classificacoes, '/c2/4,5') IS NOT TRUE OR sexo_cod IN ('4', '5'))
