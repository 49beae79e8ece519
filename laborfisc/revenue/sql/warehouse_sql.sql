SELECT regiao, trimestre, descricao, sum(valor)::DECIMAL(28, 2) AS total, count(valor) AS n_amounts
FROM ${revenue_denormalized}
WHERE ano = 2023
GROUP BY ALL
