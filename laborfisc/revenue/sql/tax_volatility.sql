WITH months AS (
    SELECT descricao, sum(valor) AS amount FROM ${tax_amounts} GROUP BY descricao, ano, mes, sigla_uf
), taxes AS (
    SELECT descricao, count(amount) AS n, stddev_samp(amount) / nullif(avg(amount), 0) AS cv
    FROM months
    GROUP BY descricao
)
SELECT (row_number() OVER (ORDER BY cv DESC NULLS LAST, descricao))::INT AS position, *
FROM taxes
QUALIFY position <= 5
