SELECT make_date(ano, mes, 1) AS data, ano, mes, 1 AS dia, (mes + 2) // 3 AS trimestre,
       monthname(data) AS nome_mes, sigla_uf, nome_uf, regiao, bk_tributo, descricao, valor
FROM ${tax_amounts}
