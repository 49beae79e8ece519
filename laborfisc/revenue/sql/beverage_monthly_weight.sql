SELECT ano, mes, make_date(ano, mes, 1) AS data,
       ['Verão', 'Outono', 'Inverno', 'Primavera'][mes % 12 // 3 + 1] AS estacao,
       sum(added)::DECIMAL(28, 2) AS total_geral,
       sum(added) FILTER (bk_tributo = 'ipi_bebidas')::DECIMAL(28, 2) AS valor_bebidas,
       valor_bebidas::DOUBLE / nullif(total_geral, 0) * 100 AS peso_pct
FROM ${tax_amounts}
GROUP BY ano, mes
