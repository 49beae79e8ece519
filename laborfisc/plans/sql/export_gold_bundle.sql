SELECT 1 AS position, 'Gap Salarial UF' AS theme, count(*) AS n_rows FROM ${wage_gap_by_state}
UNION ALL SELECT 2, 'Gap Escolaridade', count(*) FROM ${wage_gap_by_education}
UNION ALL SELECT 3, 'Gap Setor', count(*) FROM ${wage_gap_by_sector}
UNION ALL SELECT 4, 'Ocupacao', count(*) FROM ${occupation_distribution}
UNION ALL SELECT 5, 'Vagas Saldo', count(*) FROM ${job_flow_balance}
