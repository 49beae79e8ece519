-- The smallest header key of each role, per readable cube file.
WITH entries AS (
    SELECT file_id, unnest(map_keys(records[1])) AS key, unnest(map_values(records[1])) AS label
    FROM ${parsed_pages}
), folded AS (
    SELECT file_id, key, key LIKE '%C' AS is_code,
           lower(regexp_replace(strip_accents(label), '[^[:ascii:]]', '', 'g')) AS label
    FROM entries
), roles AS (
    SELECT file_id, key,
           CASE WHEN key NOT LIKE 'D%' THEN NULL
                WHEN label LIKE '%unidade da federacao%' THEN if(is_code, 'uf_cod', 'uf_nome')
                WHEN label LIKE '%grande regiao%' THEN if(is_code, 'regiao_cod', 'regiao_nome')
                WHEN NOT is_code THEN NULL
                WHEN label LIKE '%trimestre%' OR label LIKE 'ano %' THEN 'periodo'
                WHEN label LIKE '%sexo%' THEN 'sexo_cod'
                WHEN label LIKE '%variavel%' THEN 'variavel'
                WHEN label LIKE '%municipio%' THEN 'municipio_cod' END AS role
    FROM folded
)
SELECT file_id,
       min(key) FILTER (role = 'uf_cod') AS uf_key,
       min(key) FILTER (role = 'uf_nome') AS uf_nome_key,
       min(key) FILTER (role = 'regiao_cod') AS regiao_key,
       min(key) FILTER (role = 'regiao_nome') AS regiao_nome_key,
       min(key) FILTER (role = 'periodo') AS periodo_key,
       min(key) FILTER (role = 'sexo_cod') AS sexo_key,
       min(key) FILTER (role = 'variavel') AS variavel_key,
       min(key) FILTER (role = 'municipio_cod') AS municipio_key
FROM roles
GROUP BY file_id
