WITH amounts AS ${tax_amounts}, levels AS (
    SELECT 'state' AS level, ano, regiao, sigla_uf, added FROM amounts
    UNION ALL SELECT 'region', ano, regiao, NULL, added FROM amounts
    UNION ALL SELECT 'year', ano, NULL, NULL, added FROM amounts
    UNION ALL SELECT 'all', NULL, NULL, NULL, added FROM amounts
)
SELECT level, ano, regiao, sigla_uf, sum(added)::DECIMAL(28, 2) AS total FROM levels GROUP BY ALL
