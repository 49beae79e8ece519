WITH kinds AS (
    SELECT request_id, bool_and(periodo > 9999) AS quarters, bool_and(periodo <= 9999) AS years
    FROM ${request_period_spine}
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN ids IS NULL THEN 'unknown_cube'
            WHEN list_contains(levels, upper(nivel)) IS NOT TRUE THEN 'bad_level'
            WHEN if(frequencia = 'trimestral', quarters, years) IS NOT TRUE THEN 'bad_period'
            WHEN NOT list_has_all(TRY_CAST(ids AS HUGEINT[]),
                    regexp_extract_all(replace(classificacoes, '/', '//'), '/c([0-9]+)/', 1)::HUGEINT[])
                THEN 'bad_classification'
            ELSE 'ok' END AS status
FROM cube_requests LEFT JOIN ${cube_offers} USING (tabela_id) LEFT JOIN kinds USING (request_id)
