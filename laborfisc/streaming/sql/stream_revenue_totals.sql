SELECT ano, mes, sigla_uf, bk_tributo, sum(added)::DECIMAL(28, 2) AS total, count(valor) AS n_amounts
FROM ${tax_amounts}
GROUP BY ALL
