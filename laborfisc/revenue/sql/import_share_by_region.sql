SELECT (row_number() OVER (ORDER BY share_pct DESC NULLS LAST, regiao))::INT AS position, *
FROM (
    SELECT regiao, sum(added) FILTER (bk_tributo = 'imposto_importacao')::DECIMAL(28, 2) AS total_import,
           sum(added)::DECIMAL(28, 2) AS total, total_import::DOUBLE / nullif(total, 0) * 100 AS share_pct
    FROM ${tax_amounts}
    WHERE regiao IS NOT NULL
    GROUP BY regiao
)
