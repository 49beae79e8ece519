SELECT ano, mes, descricao, sum(added)::DECIMAL(28, 2) AS total
FROM ${tax_amounts}
WHERE descricao IN ('IPI AUTOMOVEIS', 'IPI BEBIDAS', 'IPI FUMO')
GROUP BY ALL
