WITH amounts AS (
    SELECT sigla_uf, bk_tributo, make_date(ano, mes, 1) AS day, sum(added) AS amount
    FROM ${tax_amounts} WHERE sigla_uf IS NOT NULL GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(DATE '2016-01-01', max(day), INTERVAL 1 MONTH))::DATE AS month FROM amounts
), sums AS (
    SELECT sigla_uf, bk_tributo, month,
           sum(if(day = month, amount, 0)) AS own,
           sum(if(year(day) = year(month) AND day <= month, amount, 0)) AS so_far,
           sum(if(year(day) = year(month) - 1 AND month(day) <= month(month), amount, 0)) AS before,
           sum(if(date_diff('month', day, month) BETWEEN 0 AND 11, amount, 0)) AS twelve
    FROM amounts, months
    GROUP BY ALL
)
SELECT sigla_uf, bk_tributo, year(month)::INT AS ano, month(month)::INT AS mes,
       own::DECIMAL(28, 2) AS total, so_far::DECIMAL(28, 2) AS total_ytd,
       if(ano > 2016, before, NULL)::DECIMAL(28, 2) AS previous_ytd,
       (so_far::DOUBLE / nullif(previous_ytd, 0)::DOUBLE - 1) * 100 AS growth_ytd_pct,
       if(month >= DATE '2016-12-01', twelve, NULL)::DECIMAL(28, 2) AS total_12m
FROM sums
