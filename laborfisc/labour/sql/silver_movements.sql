SELECT ano, mes, sigla_uf, sexo, grau_instrucao, cbo_2002, cnae_2_subclasse, tipo_movimentacao,
       saldo_movimentacao, salario_mensal, faixa_etaria
FROM ${labelled_movements}
