WITH states AS (
    SELECT DISTINCT sigla AS sigla_uf, id_uf FROM state_directory
), expected (source, periodo) AS (
    SELECT 'movements', range FROM range(202001, 202513) WHERE range % 100 BETWEEN 1 AND 12
    UNION ALL SELECT 'links', range FROM range(2020, 2026)
    UNION ALL SELECT 'revenue', range FROM range(201601, 202413) WHERE range % 100 BETWEEN 1 AND 12
    UNION ALL SELECT 'survey', range FROM range(202001, 202505) WHERE range % 100 BETWEEN 1 AND 4
), present (source, sigla_uf, periodo) AS (
    SELECT 'movements', sigla_uf, ano * 100 + mes FROM movements
    UNION ALL SELECT 'links', sigla_uf, ano FROM links
    UNION ALL SELECT 'revenue', sigla_uf, ano * 100 + mes FROM revenue_wide
    UNION ALL SELECT 'survey', sigla_uf, TRY_CAST(periodo AS INT)
              FROM ${cube_cells} JOIN states ON uf_cod = id_uf WHERE file_name = 'pnad_5436.json'
), grid AS (
    SELECT source, unnest((SELECT list(sigla_uf) FROM states)) AS sigla_uf, periodo::INT AS periodo
    FROM expected
)
SELECT grid.*, count(present.source) AS n_rows, count(present.source) = 0 AS missing
FROM grid LEFT JOIN present USING (source, sigla_uf, periodo)
GROUP BY ALL
