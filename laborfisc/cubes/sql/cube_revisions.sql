WITH downloads AS (
    FROM ${addressed_cells} WHERE valor IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY file_id, coordinates)
), histories AS (
    SELECT tabela_id, list(valor ORDER BY file_id) AS history, count(DISTINCT valor) > 1 AS revised
    FROM downloads
    GROUP BY tabela_id, coordinates
)
SELECT tabela_id, count(*) AS n_cells, count(*) FILTER (len(history) > 1) AS n_repeated,
       count(*) FILTER (revised) AS n_revised,
       avg(abs(history[-1] / nullif(history[1], 0) - 1) * 100) FILTER (revised) AS mean_revision_pct
FROM histories
GROUP BY tabela_id
