WITH quarters AS (
    SELECT sigla_uf, ano, sexo, faixa_etaria, quarter(make_date(ano, mes, 1))::INT AS trimestre,
           if(regexp_full_match(cbo_2002, '[0-9]{6}'), left(cbo_2002, 1), 'Desconhecido') AS cbo_grupamento,
           count(*) AS n, sum(saldo_movimentacao) AS net, avg(salario_mensal) FILTER (saldo_movimentacao = 1) AS wage
    FROM ${labelled_movements}
    GROUP BY ALL
), states AS (
    SELECT DISTINCT sigla AS sigla_uf, TRY_CAST(id_uf AS INT) AS uf_cod, nome AS uf_nome FROM state_directory
), survey AS (
    SELECT uf_cod, sexo, periodo // 100 AS ano, periodo % 100 AS trimestre, taxa_informalidade FROM ${informality_rate}
)
SELECT sigla_uf, uf_cod, uf_nome, ano, trimestre, sexo, faixa_etaria, cbo_grupamento, rendimento_medio,
       pessoas_ocupadas, taxa_informalidade, gap_salarial_pct,
       coalesce(net, 0)::BIGINT AS saldo_empregos, wage::DOUBLE AS salario_medio_admissao
FROM (SELECT *, unnest([1, 2, 3, 4]) AS trimestre FROM ${labour_consolidated})
LEFT JOIN quarters USING (sigla_uf, ano, trimestre, sexo, faixa_etaria, cbo_grupamento)
LEFT JOIN states USING (sigla_uf)
LEFT JOIN survey USING (uf_cod, sexo, ano, trimestre)
WHERE pessoas_ocupadas > 0 OR n > 0
