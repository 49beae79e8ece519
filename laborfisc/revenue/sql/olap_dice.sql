SELECT sigla_uf, descricao, sum(valor)::DECIMAL(28, 2) AS total
FROM ${tax_amounts}
WHERE sigla_uf IN ('SP', 'RJ') AND descricao IN ('IRPF', 'IPI FUMO')
GROUP BY ALL
