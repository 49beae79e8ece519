SELECT ano, amounts.sigla_uf, seen.nome_uf, seen.regiao, sum(added)::DECIMAL(28, 2) AS total
FROM ${tax_amounts} AS amounts
ASOF LEFT JOIN ${state_sightings} AS seen
    ON amounts.sigla_uf = seen.sigla_uf AND make_date(ano, mes, 1) >= data_inicio
GROUP BY ALL
