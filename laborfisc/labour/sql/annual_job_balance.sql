SELECT ano::VARCHAR AS ano, sigla_uf, sexo, coalesce(sum(saldo_movimentacao), 0)::BIGINT AS saldo
FROM ${labelled_movements}
WHERE sigla_uf IS NOT NULL AND sexo IS NOT NULL AND idade BETWEEN 1 AND 120
GROUP BY ALL
