-- Means are taken in cents and cleared of floating-point noise before ties are rounded.
SELECT *,
       (row_number() OVER (ORDER BY share_pct, setor))::INT AS share_position,
       (row_number() OVER (ORDER BY gap_pct DESC NULLS LAST, setor))::INT AS gap_position
FROM (
    SELECT setor,
           round_even(avg(round(share_pct * 100)), 0) / 100 AS share_pct,
           round_even(avg(round(gap_pct * 100)), 0) / 100 AS gap_pct,
           round_even(round(avg(salario_medio * 100), 7), 0) / 100 AS salario_medio
    FROM ${wage_gap_by_sector}
    WHERE sexo = 'Feminino'
    GROUP BY setor
)
