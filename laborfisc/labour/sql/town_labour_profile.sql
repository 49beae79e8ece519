WITH records AS (
    SELECT id_municipio, sexo, 1 AS link, wage FROM ${labelled_links} WHERE ano = 2022
    UNION ALL BY NAME
    SELECT id_municipio, sexo, saldo_movimentacao FROM ${labelled_movements} WHERE ano = 2022
    UNION ALL BY NAME
    SELECT municipio_cod AS id_municipio, sexo, valor, file_id, pos FROM ${cube_cells}
    WHERE file_name = 'censo_10268.json' AND nc = '6' AND variavel = '8402' AND periodo = '2022' AND valor IS NOT NULL
), groups AS (
    SELECT id_municipio, sexo, count(link) AS n_vinculos, avg(wage)::DOUBLE AS salario_medio,
           coalesce(sum(saldo_movimentacao), 0)::BIGINT AS saldo,
           last(valor ORDER BY file_id, pos) FILTER (valor IS NOT NULL) AS rendimento_censo
    FROM records WHERE id_municipio IS NOT NULL AND sexo IS NOT NULL
    GROUP BY ALL
)
SELECT groups.*,
       (men.salario_medio - women.salario_medio) / nullif(women.salario_medio, 0) * 100 AS gap_formal_pct,
       (men.rendimento_censo - women.rendimento_censo) / nullif(women.rendimento_censo, 0) * 100 AS gap_censo_pct
FROM groups
LEFT JOIN (FROM groups WHERE sexo = 'Masculino') AS men USING (id_municipio)
LEFT JOIN (FROM groups WHERE sexo = 'Feminino') AS women USING (id_municipio)
