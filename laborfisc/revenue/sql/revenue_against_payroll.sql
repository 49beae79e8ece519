WITH taxes AS (
    SELECT sigla_uf, ano, sum(added)::DECIMAL(28, 2) AS total,
           sum(added) FILTER (bk_tributo = 'irpf')::DECIMAL(28, 2) AS total_irpf
    FROM ${tax_amounts}
    GROUP BY ALL
), jobs AS (
    SELECT sigla_uf, ano, count(*) AS n_vinculos, (12 * coalesce(sum(wage), 0))::DECIMAL(28, 2) AS payroll
    FROM ${labelled_links}
    GROUP BY ALL
)
SELECT *, total::DOUBLE / n_vinculos AS revenue_per_job,
       total_irpf::DOUBLE / nullif(payroll, 0) * 100 AS irpf_pct_of_payroll
FROM taxes JOIN jobs USING (sigla_uf, ano)
