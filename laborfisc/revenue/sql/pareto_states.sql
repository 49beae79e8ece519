SELECT (row_number() OVER leading_states)::INT AS position, sigla_uf, total,
       (100 * sum(total) OVER leading_states)::DOUBLE / nullif(sum(total) OVER (), 0) AS share_acumulado
FROM (SELECT sigla_uf, sum(added)::DECIMAL(28, 2) AS total FROM ${tax_amounts} GROUP BY ALL)
WHERE sigla_uf IS NOT NULL
WINDOW leading_states AS (ORDER BY total DESC, sigla_uf)
QUALIFY share_acumulado <= 55
