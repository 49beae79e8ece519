SELECT *, (row_number() OVER (ORDER BY sigla_uf NULLS FIRST))::INT AS sk_localidade,
       DATE '2016-01-01' AS data_inicio, DATE '9999-12-31' AS data_fim, 1 AS is_current
FROM (SELECT DISTINCT sigla_uf, nome_uf, regiao FROM ${stage_revenue})
