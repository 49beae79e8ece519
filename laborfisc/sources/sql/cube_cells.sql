-- Every cell of every readable cube file, with its roles as text and its value as a number.
WITH cells AS (
    SELECT file_id, file_name, tabela_id,
           (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) AS cell
    FROM ${parsed_pages}
)
SELECT file_id, file_name, tabela_id, pos, cell, cell['NC'] AS nc, cell['V'] AS v,
       cell[uf_key] AS uf_cod, cell[uf_nome_key] AS uf_nome,
       cell[regiao_key] AS regiao_cod, cell[regiao_nome_key] AS regiao_nome,
       cell[periodo_key] AS periodo, cell[variavel_key] AS variavel,
       cell[municipio_key] AS municipio_cod, cell[sexo_key] AS sexo_cod,
       CASE cell[sexo_key] WHEN '4' THEN 'Masculino' WHEN '5' THEN 'Feminino' END AS sexo,
       CASE WHEN regexp_full_match(cell['V'], '[-+0-9.,eE ]+')
             AND isfinite(TRY_CAST(replace(cell['V'], ',', '.') AS DOUBLE))
            THEN TRY_CAST(replace(cell['V'], ',', '.') AS DOUBLE) END AS valor
FROM cells LEFT JOIN ${header_keys} USING (file_id)
WHERE pos > 0
