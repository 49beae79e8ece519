SELECT ano, sigla_uf, cbo_2002, sexo, wage AS valor_remuneracao_media,
       count(*) OVER peers AS n_peers,
       rank() OVER (PARTITION BY ano, cbo_2002 ORDER BY wage) - 1 AS n_below,
       wage::DOUBLE / median(wage::DOUBLE) OVER peers AS ratio_to_median
FROM ${labelled_links}
WHERE wage > 0 AND sexo IS NOT NULL AND cbo_2002 IS NOT NULL
WINDOW peers AS (PARTITION BY ano, cbo_2002)
