WITH stock AS (
    SELECT sigla_uf, ano, count(*) AS jobs FROM links WHERE vinculo_ativo_3112 = '1' GROUP BY ALL
), flow AS (
    SELECT sigla_uf, ano, sum(saldo_movimentacao)::BIGINT AS net FROM movements GROUP BY ALL
)
SELECT closing.sigla_uf, closing.ano, opening.jobs AS estoque_anterior, closing.jobs AS estoque,
       coalesce(net, 0) AS saldo, estoque - estoque_anterior - saldo AS residual,
       abs(residual) * 20 <= estoque_anterior AS within_tolerance
FROM stock AS closing
LEFT JOIN flow USING (sigla_uf, ano)
JOIN stock AS opening ON opening.sigla_uf = closing.sigla_uf AND opening.ano = closing.ano - 1
