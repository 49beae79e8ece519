SELECT (row_number() OVER (ORDER BY sum(added) DESC, sigla_uf))::INT AS position, sigla_uf,
       sum(added)::DECIMAL(28, 2) AS total, total::DOUBLE / 1e9 AS total_billions,
       total::DOUBLE / (SELECT nullif(sum(added), 0) FROM ${tax_amounts}) * 100 AS share_pct
FROM ${tax_amounts}
WHERE sigla_uf IS NOT NULL
GROUP BY sigla_uf
QUALIFY position <= 5
