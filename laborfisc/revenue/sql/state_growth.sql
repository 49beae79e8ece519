SELECT (row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, sigla_uf))::INT AS position, *
FROM (
    SELECT sigla_uf, sum(added) FILTER (ano = 2022)::DECIMAL(28, 2) AS total_base,
           sum(added) FILTER (ano = 2023)::DECIMAL(28, 2) AS total_target,
           (total_target::DOUBLE / nullif(total_base, 0) - 1) * 100 AS growth_pct
    FROM ${tax_amounts}
    WHERE sigla_uf IS NOT NULL
    GROUP BY sigla_uf
)
QUALIFY position <= 5
