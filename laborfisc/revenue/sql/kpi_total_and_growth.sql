SELECT coalesce(sum(valor), 0)::DECIMAL(28, 2) AS total, total::DOUBLE / 1e12 AS total_trillions,
       coalesce(sum(valor) FILTER (ano = 2022), 0)::DECIMAL(28, 2) AS total_base,
       coalesce(sum(valor) FILTER (ano = 2023), 0)::DECIMAL(28, 2) AS total_target,
       (total_target::DOUBLE / nullif(total_base, 0) - 1) * 100 AS growth_pct
FROM ${tax_amounts}
