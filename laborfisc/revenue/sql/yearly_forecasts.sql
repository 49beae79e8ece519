-- Forecasts of 2023 and of 2024, each from the years before it.
WITH months AS (
    SELECT sigla_uf, bk_tributo, ano, mes, sum(added)::DECIMAL(28, 2) AS total
    FROM ${tax_amounts}
    WHERE sigla_uf IS NOT NULL
    GROUP BY ALL
), points AS (
    SELECT *, ano * 12 + mes AS t, ln(total) AS y, unnest(range(greatest(ano + 1, 2023), 2025)) AS year
    FROM months
    WHERE total > 0
), means AS (
    SELECT year, sigla_uf, bk_tributo, mes, avg(t) AS mean_t, avg(y) AS mean_y FROM points GROUP BY ALL
), slopes AS (
    SELECT year, sigla_uf, bk_tributo, sum((t - mean_t) * (y - mean_y)) / sum((t - mean_t) ** 2) AS slope
    FROM points JOIN means USING (year, sigla_uf, bk_tributo, mes)
    GROUP BY ALL
    HAVING count(*) >= 24 AND count(DISTINCT mes) = 12
)
SELECT year, sigla_uf, bk_tributo, mes, exp(mean_y + slope * (year * 12 + mes - mean_t)) AS forecast,
       actual, year_before
FROM means
JOIN slopes USING (year, sigla_uf, bk_tributo)
LEFT JOIN (SELECT * RENAME (ano AS year, total AS actual) FROM months) USING (year, sigla_uf, bk_tributo, mes)
LEFT JOIN (SELECT sigla_uf, bk_tributo, ano + 1 AS year, mes, total AS year_before FROM months)
    USING (year, sigla_uf, bk_tributo, mes)
