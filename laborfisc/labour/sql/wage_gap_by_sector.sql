WITH by_sex AS (
    SELECT sigla_uf, ano, setor, sexo, count(*) AS n_vinculos, sum(wage)::DOUBLE / count(*) AS salario_medio
    FROM ${labelled_links}
    WHERE COLUMNS(['sigla_uf', 'sexo', 'setor', 'wage']) IS NOT NULL
    GROUP BY ALL
), sectors AS (
    SELECT sigla_uf, ano, setor, sum(n_vinculos)::BIGINT AS total_vinculos,
           max(salario_medio) FILTER (sexo = 'Masculino') AS men,
           max(salario_medio) FILTER (sexo = 'Feminino') AS women
    FROM by_sex
    GROUP BY ALL
)
SELECT by_sex.*, total_vinculos,
       round_even(n_vinculos / total_vinculos * 100 * 100, 0) / 100 AS share_pct,
       round_even((men - women) / nullif(women, 0) * 100 * 100, 0) / 100 AS gap_pct
FROM by_sex JOIN sectors USING (sigla_uf, ano, setor)
