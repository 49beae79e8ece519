WITH counts AS (
    SELECT file_id, count(*) AS cells, count(valor) AS numbers,
           count(*) FILTER (v IN ('-', '...', 'X', 'x', 'C', '')) AS markers
    FROM ${cube_cells}
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN records IS NULL THEN 'unreadable' WHEN cells IS NULL THEN 'no_cells' ELSE 'ok' END AS status,
       uf_key, periodo_key, sexo_key, coalesce(cells, 0) AS n_cells, coalesce(numbers, 0) AS n_numbers,
       coalesce(markers, 0) AS n_missing, n_cells - n_numbers - n_missing AS n_junk
FROM ${parsed_pages} LEFT JOIN ${header_keys} USING (file_id) LEFT JOIN counts USING (file_id)
