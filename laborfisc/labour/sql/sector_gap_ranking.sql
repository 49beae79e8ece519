SELECT gap_position AS position, setor, gap_pct, share_pct, salario_medio
FROM ${sector_female_summary}
WHERE gap_pct IS NOT NULL
