WITH register AS (
    SELECT sigla_uf, ano, sexo, sum(wage)::DOUBLE / count(*) AS computed
    FROM ${labelled_links}
    WHERE COLUMNS(['sigla_uf', 'sexo', 'wage']) IS NOT NULL
    GROUP BY ALL
), households AS (
    SELECT sigla AS sigla_uf, TRY_CAST(left(periodo, 4) AS INT) AS ano, sexo, avg(valor) AS published
    FROM ${cube_cells} JOIN (SELECT DISTINCT sigla, id_uf FROM state_directory) ON id_uf = uf_cod
    WHERE file_name = 'pnad_5436.json' AND variavel = '8101' AND sexo IS NOT NULL
      AND valor IS NOT NULL AND regexp_full_match(periodo, '[0-9]{6}')
    GROUP BY ALL
)
SELECT *, (computed - published) / nullif(published, 0) * 100 AS diff_pct,
       CASE WHEN published IS NULL THEN 'only_computed' WHEN computed IS NULL THEN 'only_published'
            WHEN diff_pct BETWEEN -10 AND 10 THEN 'ok' ELSE 'differs' END AS status
FROM register FULL JOIN households USING (sigla_uf, ano, sexo)
