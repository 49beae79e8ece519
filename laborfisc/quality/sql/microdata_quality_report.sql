WITH records AS (
    SELECT 'links' AS source, ano, sigla_uf, sexo IN (1, 2) AS has_sex, idade, cbo_2002,
           cnae_2_subclasse, valor_remuneracao_media AS wage, to_json(links) AS whole_row
    FROM links
    UNION ALL
    SELECT 'movements', ano, sigla_uf, sexo IN (1, 3), idade, cbo_2002,
           cnae_2_subclasse, salario_mensal, to_json(movements)
    FROM movements
)
SELECT source, ano, count(*) AS n_rows, count(*) - count(DISTINCT whole_row) AS n_repeats,
       count(*) FILTER (sigla_uf IS NULL) AS n_no_state,
       count(*) FILTER (has_sex IS NOT TRUE) AS n_bad_sex,
       count(*) FILTER ((idade BETWEEN 1 AND 120) IS NOT TRUE) AS n_bad_age,
       count(*) FILTER (wage IS NULL) AS n_no_wage,
       count(*) FILTER (wage <= 0) AS n_zero_wage,
       count(*) FILTER (regexp_full_match(cbo_2002, '[0-9]{6}') IS NOT TRUE) AS n_bad_occupation,
       count(*) FILTER (regexp_full_match(cnae_2_subclasse, '[0-9]{7}') IS NOT TRUE) AS n_bad_industry
FROM records
GROUP BY ALL
