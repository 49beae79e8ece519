SELECT mes, nome_mes, sum(valor)::DECIMAL(28, 2) AS total
FROM ${revenue_denormalized}
WHERE sigla_uf = 'SP' AND ano = 2023
GROUP BY ALL
