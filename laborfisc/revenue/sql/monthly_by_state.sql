SELECT ano, mes, sigla_uf, sum(added)::DECIMAL(28, 2) AS total, total::DOUBLE / 1e9 AS total_billions
FROM ${tax_amounts}
WHERE sigla_uf IS NOT NULL
GROUP BY ano, mes, sigla_uf
