-- Revenue per inhabitant of every state and year.
SELECT sigla_uf, ano, total, populacao, total::DOUBLE / nullif(populacao, 0) AS per_capita
FROM (SELECT sigla_uf, ano, sum(added)::DECIMAL(28, 2) AS total FROM ${tax_amounts} GROUP BY ALL)
LEFT JOIN population USING (sigla_uf, ano)
WHERE sigla_uf IS NOT NULL
