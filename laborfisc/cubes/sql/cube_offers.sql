-- Frequency, territorial levels and classifications of every cube with readable metadata.
SELECT tabela_id, metadata ->> '$.periodicidade.frequencia' AS frequencia,
       metadata ->> '$.nivelTerritorial.Administrativo[*]' AS levels,
       list_filter(metadata ->> '$.classificacoes[*].id', lambda id: id IS NOT NULL) AS ids
FROM (SELECT tabela_id, CASE WHEN json_valid(body) THEN body END::JSON AS metadata FROM cube_metadata)
WHERE json_type(metadata) = 'OBJECT'
