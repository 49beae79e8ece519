SELECT ano, mes, sigla_uf, sexo, faixa_etaria,
       count(*) FILTER (saldo_movimentacao = 1) AS admissoes,
       count(*) FILTER (saldo_movimentacao = -1) AS desligamentos,
       coalesce(sum(saldo_movimentacao), 0)::BIGINT AS saldo,
       avg(salario_mensal) FILTER (saldo_movimentacao = 1)::DOUBLE AS salario_medio_admissao,
       count(*) FILTER (indicador_fora_prazo = 1) AS n_late,
       CASE n_late WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM ${labelled_movements}
WHERE COLUMNS(['sigla_uf', 'sexo', 'faixa_etaria']) IS NOT NULL
GROUP BY ano, mes, sigla_uf, sexo, faixa_etaria
