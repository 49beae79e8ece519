SELECT (row_number() OVER (ORDER BY share_pct DESC NULLS LAST, sigla_uf))::INT AS position, *,
       (share_pct > 50) IS TRUE AS dependent
FROM (
    SELECT sigla_uf, descricao AS tributo_dominante,
           sum(added)::DOUBLE / nullif(sum(sum(added)) OVER (PARTITION BY sigla_uf), 0) * 100 AS share_pct
    FROM ${tax_amounts}
    WHERE sigla_uf IS NOT NULL
    GROUP BY sigla_uf, descricao
    QUALIFY row_number() OVER (PARTITION BY sigla_uf ORDER BY sum(added) DESC, descricao) = 1
)
