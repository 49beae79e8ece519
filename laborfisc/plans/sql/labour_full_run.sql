WITH cells AS ${survey_cells_in_scope}, scope AS (
    SELECT sigla_uf, unnest(range(2020, 2026)) AS ano FROM unnest(['PR', 'SC', 'RS']) AS states (sigla_uf)
)
SELECT 'bronze' AS layer, 'collect_movements' AS dataset, count(*) AS n_rows FROM ${collect_movements}
UNION ALL SELECT 'bronze', 'collect_active_links', count(*) FROM ${collect_active_links}
UNION ALL SELECT 'bronze', 'collect_survey_cubes', count(*) FROM cells
UNION ALL SELECT 'bronze', 'collect_census_cubes', count(*) FROM ${collect_census_cubes}
UNION ALL SELECT 'silver', 'silver_movements', count(*) FROM ${silver_movements} NATURAL JOIN scope
UNION ALL SELECT 'silver', 'silver_links', count(*) FROM ${silver_links} NATURAL JOIN scope
UNION ALL SELECT 'silver', 'silver_survey', count(*) FROM cells
UNION ALL SELECT 'gold', 'wage_gap_by_state', count(DISTINCT (uf_cod, uf_nome, periodo)) FROM cells
          WHERE tabela_id = '5436' AND uf_nome IS NOT NULL AND valor IS NOT NULL
UNION ALL SELECT 'gold', 'wage_gap_by_education', count(*) FROM ${education_gaps} NATURAL JOIN scope
UNION ALL SELECT 'gold', 'wage_gap_by_sector', count(*) FROM ${wage_gap_by_sector} NATURAL JOIN scope
UNION ALL SELECT 'gold', 'occupation_distribution', count(*) FROM ${occupation_distribution} NATURAL JOIN scope
UNION ALL SELECT 'gold', 'job_flow_balance', count(*) FROM ${job_flow_balance} NATURAL JOIN scope
