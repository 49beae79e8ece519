SELECT ano, mes,
       ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][mes] AS nome_mes,
       sum(added)::DECIMAL(28, 2) AS total, total::DOUBLE / 1e9 AS total_billions,
       (sum(sum(added)) OVER (PARTITION BY mes))::DECIMAL(28, 2) AS total_all_years
FROM ${tax_amounts}
GROUP BY ano, mes
