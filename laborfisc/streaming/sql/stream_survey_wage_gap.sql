WITH earnings AS (
    SELECT TRY_CAST(uf_cod AS INT) AS uf_cod, TRY_CAST(periodo AS INT) AS periodo, sexo, valor, file_id, pos
    FROM ${cube_cells}
    WHERE file_name = 'pnad_5436.json' AND variavel = '8101'
)
SELECT uf_cod, periodo,
       last(valor ORDER BY file_id, pos) FILTER (sexo = 'Feminino') AS salario_feminino,
       last(valor ORDER BY file_id, pos) FILTER (sexo = 'Masculino') AS salario_masculino,
       round_even((salario_masculino - salario_feminino) / nullif(salario_feminino, 0) * 100 * 100, 0)
           / 100 AS gap_pct
FROM earnings
WHERE COLUMNS(*) IS NOT NULL
GROUP BY uf_cod, periodo
