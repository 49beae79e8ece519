WITH returns AS (
    SELECT *, make_date(ano, mes, 1) AS month,
           coalesce(list_sum([imposto_importacao, ipi_fumo, ipi_bebidas, ipi_automoveis, cide_combustiveis,
                              irpf, irpj_demais_empresas, cofins, pis_pasep]), 0) AS amount
    FROM revenue_wide WHERE ano BETWEEN 2016 AND 2024
), offices AS (
    SELECT id_unidade, count(*) AS n_returns, min(ano * 100 + mes) AS first_month, max(ano * 100 + mes) AS last_month,
           min(month) AS since, count(DISTINCT month) AS n_months, sum(amount) AS amount
    FROM returns GROUP BY ALL
), originals AS (
    SELECT id_unidade, count(*) AS n_distinct, sum(amount) AS distinct_amount FROM (SELECT DISTINCT * FROM returns) GROUP BY ALL
), missing AS (
    SELECT id_unidade, unnest(generate_series(since, (SELECT max(month) FROM returns), INTERVAL 1 MONTH))::DATE AS month
    FROM offices
    EXCEPT SELECT id_unidade, month FROM returns
), runs AS (
    SELECT id_unidade, count(*) AS length
    FROM (SELECT id_unidade, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY id_unidade ORDER BY month) AS run
          FROM missing)
    GROUP BY id_unidade, run
), gaps AS (
    SELECT id_unidade, sum(length) AS total, max(length) AS longest FROM runs GROUP BY ALL
)
SELECT id_unidade, n_returns, first_month, last_month, coalesce(total, 0)::BIGINT AS n_missing,
       coalesce(longest, 0) AS longest_gap, n_returns - n_distinct AS n_repeats, n_distinct - n_months AS n_supplementary,
       (amount - distinct_amount)::DECIMAL(28, 2) AS repeated_amount
FROM offices JOIN originals USING (id_unidade) LEFT JOIN gaps USING (id_unidade)
