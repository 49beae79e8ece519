SELECT ano, (1 + 10 * below // n)::INT AS decile, count(*) AS n_vinculos,
       min(wage) AS min_wage, max(wage) AS max_wage,
       count(*) FILTER (sexo = 'Feminino') / count(*) * 100 AS female_share_pct
FROM (
    SELECT ano, sexo, wage, count(*) OVER (PARTITION BY ano) AS n,
           rank() OVER (PARTITION BY ano ORDER BY wage) - 1 AS below
    FROM ${labelled_links}
    WHERE wage > 0 AND sexo IS NOT NULL
)
GROUP BY ALL
