WITH occupations AS (
    SELECT ano, cbo_2002,
           count(*) FILTER (sexo = 'Masculino') AS n_masculino,
           count(*) FILTER (sexo = 'Feminino') AS n_feminino,
           sum(wage) FILTER (sexo = 'Masculino')::DOUBLE / n_masculino AS men,
           sum(wage) FILTER (sexo = 'Feminino')::DOUBLE / n_feminino AS women,
           round_even((men - women) / women * 100 * 100, 0) / 100 AS gap_pct
    FROM ${labelled_links}
    WHERE wage > 0 AND cbo_2002 IS NOT NULL
    GROUP BY ano, cbo_2002
    HAVING n_masculino >= 5 AND n_feminino >= 5
)
SELECT ano, (row_number() OVER (PARTITION BY ano ORDER BY gap_pct DESC, cbo_2002))::INT AS position,
       cbo_2002, n_masculino, n_feminino, gap_pct
FROM occupations
QUALIFY position <= 20
