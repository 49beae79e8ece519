WITH occupations AS (
    SELECT sigla_uf, ano, count(*) FILTER (sexo = 'Masculino') AS men,
           count(*) FILTER (sexo = 'Feminino') AS women
    FROM ${labelled_links}
    WHERE COLUMNS(['sigla_uf', 'sexo', 'cbo_2002']) IS NOT NULL
    GROUP BY sigla_uf, ano, cbo_2002
), differences AS (
    SELECT *, men / nullif(sum(men) OVER state_year, 0) - women / nullif(sum(women) OVER state_year, 0) AS d
    FROM occupations
    WINDOW state_year AS (PARTITION BY sigla_uf, ano)
)
SELECT sigla_uf, ano, sum(men)::BIGINT AS n_masculino, sum(women)::BIGINT AS n_feminino,
       count(*) AS n_occupations, sum(abs(d)) / 2 AS dissimilarity
FROM differences
GROUP BY ALL
