WITH stock AS (
    SELECT sigla_uf, sexo, ano FROM ${labelled_links} WHERE sigla_uf IS NOT NULL AND sexo IS NOT NULL
), wanted AS (
    SELECT sigla_uf, sexo, unnest(range(2020, 2026))::INT AS ano, (SELECT max(ano) FROM stock) AS latest
    FROM (SELECT DISTINCT sigla_uf, sexo FROM stock)
)
SELECT sigla_uf, sexo, ano,
       (SELECT count(*) FROM stock AS s
        WHERE s.sigla_uf = w.sigla_uf AND s.sexo = w.sexo AND s.ano = least(w.ano, latest))
       + (SELECT coalesce(sum(saldo_movimentacao), 0)::BIGINT FROM ${labelled_movements} AS m
          WHERE m.sigla_uf = w.sigla_uf AND m.sexo = w.sexo AND m.ano BETWEEN latest + 1 AND w.ano)
           AS estoque,
       if(ano <= latest, 'observed', 'extended') AS origem
FROM wanted AS w
