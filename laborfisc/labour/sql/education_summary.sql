-- Means are taken in cents and cleared of floating-point noise before ties are rounded.
SELECT ordem, escolaridade,
       round_even(round(avg(salario_masculino * 100), 7), 0) / 100 AS salario_masculino,
       round_even(round(avg(salario_feminino * 100), 7), 0) / 100 AS salario_feminino,
       round_even(avg(round(gap_pct * 100)), 0) / 100 AS gap_pct
FROM ${education_gaps}
WHERE escolaridade IS NOT NULL
GROUP BY ordem, escolaridade
