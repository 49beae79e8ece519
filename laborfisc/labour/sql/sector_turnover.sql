WITH flow AS (
    SELECT ano, setor, sexo, count(*) FILTER (saldo_movimentacao = 1) AS admissoes,
           count(*) FILTER (saldo_movimentacao = -1) AS desligamentos
    FROM ${labelled_movements}
    WHERE setor IS NOT NULL AND sexo IS NOT NULL
    GROUP BY ALL
), stock AS (
    SELECT ano + 1 AS ano, setor, sexo, count(*) AS jobs FROM ${labelled_links} GROUP BY ALL
)
SELECT flow.*, coalesce(jobs, 0) AS estoque_inicial,
       (admissoes + desligamentos) / 2 / jobs * 100 AS turnover_pct
FROM flow LEFT JOIN stock USING (ano, setor, sexo)
