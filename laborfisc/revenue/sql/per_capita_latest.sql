SELECT (row_number() OVER (ORDER BY per_capita DESC NULLS LAST, sigla_uf))::INT AS position, *
FROM ${per_capita}
WHERE ano = (SELECT max(ano) FROM ${per_capita})
