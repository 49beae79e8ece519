SELECT *, round_even(n_vinculos / total_vinculos * 100 * 100, 0) / 100 AS share_pct
FROM (
    SELECT ano, sigla_uf, cbo_2002, sexo, count(*) AS n_vinculos,
           sum(wage)::DOUBLE / count(*) AS salario_medio,
           (sum(count(*)) OVER (PARTITION BY ano, sigla_uf, cbo_2002))::BIGINT AS total_vinculos
    FROM ${labelled_links}
    WHERE COLUMNS(['sigla_uf', 'sexo', 'cbo_2002', 'wage']) IS NOT NULL
    GROUP BY ano, sigla_uf, cbo_2002, sexo
)
