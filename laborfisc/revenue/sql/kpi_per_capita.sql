SELECT (row_number() OVER (ORDER BY per_capita DESC NULLS LAST, sigla_uf, ano))::INT AS position, *
FROM ${per_capita}
QUALIFY position <= 5
