SELECT *, informais / nullif(ocupados, 0) * 100 AS taxa_informalidade
FROM (
    SELECT TRY_CAST(uf_cod AS INT) AS uf_cod, TRY_CAST(periodo AS INT) AS periodo, sexo,
           avg(valor) FILTER (variavel = '8202') AS ocupados,
           avg(valor) FILTER (variavel = '8204') AS informais
    FROM ${cube_cells}
    WHERE file_name = 'pnad_4093.json' AND variavel IN ('8202', '8204') AND valor IS NOT NULL
    GROUP BY ALL
)
WHERE COLUMNS(['uf_cod', 'periodo', 'sexo']) IS NOT NULL
