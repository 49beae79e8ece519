WITH wanted AS (
    SELECT DISTINCT request_id, periodo::VARCHAR AS periodo FROM ${request_period_spine}
), found AS (
    SELECT request_id, count(DISTINCT periodo) AS periods, count(*) AS cells
    FROM cube_requests JOIN wanted USING (request_id) JOIN ${cube_cells} USING (tabela_id, periodo)
    WHERE nivel = 'n' || nc
      AND (territorios = 'all' OR nc = '1' OR list_contains(string_split(territorios, ','),
           CASE nc WHEN '2' THEN regiao_cod WHEN '3' THEN uf_cod WHEN '6' THEN municipio_cod END))
      AND (contains(classificacoes, '/c2/4,5') IS NOT TRUE OR sexo_cod IN ('4', '5'))
    GROUP BY request_id
)
SELECT request_id, (SELECT count(*) FROM wanted WHERE wanted.request_id = r.request_id) AS n_periods,
       coalesce(periods, 0) AS n_periods_found, coalesce(cells, 0) AS n_cells
FROM cube_requests AS r LEFT JOIN found USING (request_id)
