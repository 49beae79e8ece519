SELECT (row_number() OVER (ORDER BY sum(added) DESC, descricao))::INT AS position, descricao,
       sum(added)::DECIMAL(28, 2) AS total, total::DOUBLE / 1e9 AS total_billions,
       total::DOUBLE / nullif(sum(sum(added)) OVER (), 0) * 100 AS share_pct
FROM ${tax_amounts}
GROUP BY descricao
