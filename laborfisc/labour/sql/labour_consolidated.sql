WITH records AS (
    SELECT sigla_uf, ano, sexo, band AS faixa_etaria, cbo_2002, 1 AS link, wage FROM ${labelled_links}
    UNION ALL BY NAME
    SELECT sigla_uf, ano, sexo, faixa_etaria, cbo_2002, saldo_movimentacao, salario_mensal
    FROM ${labelled_movements}
), groups AS (
    SELECT sigla_uf, ano, sexo, faixa_etaria,
           if(regexp_full_match(cbo_2002, '[0-9]{6}'), left(cbo_2002, 1), 'Desconhecido') AS cbo_grupamento,
           count(link) AS pessoas_ocupadas, avg(wage)::DOUBLE AS rendimento_medio,
           coalesce(sum(saldo_movimentacao), 0)::BIGINT AS saldo_empregos,
           avg(salario_mensal) FILTER (saldo_movimentacao = 1)::DOUBLE AS salario_medio_admissao
    FROM records
    WHERE COLUMNS(['sigla_uf', 'sexo', 'faixa_etaria']) IS NOT NULL
    GROUP BY ALL
), sexes AS (
    SELECT sigla_uf, ano, faixa_etaria, cbo_grupamento,
           max(rendimento_medio) FILTER (sexo = 'Masculino') AS men,
           max(rendimento_medio) FILTER (sexo = 'Feminino') AS women
    FROM groups
    GROUP BY ALL
)
SELECT sigla_uf, ano, sexo, faixa_etaria, cbo_grupamento, pessoas_ocupadas, rendimento_medio,
       (men - women) / nullif(women, 0) * 100 AS gap_salarial_pct, saldo_empregos, salario_medio_admissao
FROM groups JOIN sexes USING (sigla_uf, ano, faixa_etaria, cbo_grupamento)
