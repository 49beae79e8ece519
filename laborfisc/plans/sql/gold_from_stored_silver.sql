WITH of_registers AS (
    SELECT 'wage_gap_by_education' AS dataset, sigla_uf AS uf, ano, salario_feminino AS wage FROM ${education_gaps}
    UNION ALL SELECT 'wage_gap_by_sector', sigla_uf, ano, salario_medio FROM ${wage_gap_by_sector}
    UNION ALL SELECT 'occupation_distribution', sigla_uf, ano, salario_medio FROM ${occupation_distribution}
    UNION ALL SELECT 'job_flow_balance', sigla_uf, ano, salario_medio_admissao FROM ${job_flow_balance}
), gold AS (
    FROM of_registers WHERE uf IN ('PR', 'SC', 'RS') AND ano BETWEEN 2020 AND 2025
    UNION ALL
    SELECT 'wage_gap_by_state', uf_cod, left(periodo, 4)::INT, avg(valor) FILTER (sexo = 'Feminino')
    FROM ${survey_cells_in_scope}
    WHERE tabela_id = '5436' AND uf_nome IS NOT NULL AND valor IS NOT NULL
    GROUP BY uf_cod, uf_nome, periodo
)
SELECT dataset, uf, ano, count(*) AS n_rows, coalesce(sum(wage), 0) AS wage_sum FROM gold GROUP BY ALL
