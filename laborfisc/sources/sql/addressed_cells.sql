-- The cells of survey and census cubes with their level, their territory, and as pairs of heading
-- and code all their dimensions (coordinates) and those without a role (categoria).
WITH headings AS (
    SELECT file_id, key,
           lower(regexp_replace(strip_accents(coalesce(records[1][key], '')), '[^[:ascii:]]', '', 'g')) AS heading,
           NOT list_contains([uf_key, regiao_key, periodo_key, sexo_key, variavel_key, municipio_key], key)
               AND NOT regexp_matches(heading, '^(pais|brasil) ') AS is_other
    FROM (SELECT file_id, records[:1] AS records, unnest(map_keys(records[1])) AS key FROM ${parsed_pages})
    JOIN ${header_keys} USING (file_id)
    WHERE regexp_full_match(key, 'D[0-9]+C')
), cells AS MATERIALIZED (
    FROM ${cube_cells} WHERE regexp_full_match(file_name, '(pnad|censo)_.*[.]json')
), addresses AS (
    SELECT file_id, pos, string_agg(pair, ';' ORDER BY pair) AS every_pair,
           string_agg(pair, ';' ORDER BY pair) FILTER (is_other) AS other_pairs
    FROM (SELECT *, heading || '=' || coalesce(cell[key], '') AS pair FROM cells JOIN headings USING (file_id))
    GROUP BY ALL
)
SELECT cells.*, 'n' || nc AS nivel,
       CASE nc WHEN '2' THEN regiao_cod WHEN '3' THEN uf_cod WHEN '6' THEN municipio_cod END AS territorio,
       coalesce(other_pairs, '') AS categoria, coalesce(every_pair, '') AS coordinates
FROM cells LEFT JOIN addresses USING (file_id, pos)
