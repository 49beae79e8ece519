SELECT CASE uf_cod WHEN 41 THEN 'Paraná' WHEN 42 THEN 'Santa Catarina'
                   WHEN 43 THEN 'Rio Grande do Sul' ELSE uf_cod::VARCHAR END AS uf,
       periodo,
       CASE WHEN periodo BETWEEN 100000 AND 999999
            THEN printf('T%d %d', periodo % 100, periodo // 100) END AS periodo_label,
       avg(gap_pct) AS gap_pct,
       (row_number() OVER (PARTITION BY uf_cod ORDER BY periodo))::INT AS position
FROM ${wage_gap_by_state}
GROUP BY uf_cod, periodo
