SELECT tabela_id, ids IS NOT NULL AS readable, frequencia,
       CASE WHEN readable THEN if(list_contains(levels, 'N3'), 'n3', 'n1') END AS nivel,
       CASE WHEN readable THEN coalesce(array_to_string(
           list_transform(ids, lambda id: if(id = '2', '/c2/4,5', '/c' || id || '/all')), ''), '')
       END AS classificacoes
FROM cube_metadata LEFT JOIN ${cube_offers} USING (tabela_id)
