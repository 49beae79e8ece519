WITH levels (code, escolaridade) AS (
    VALUES ('18837', 'Analfabeto'), ('120712', 'Fund. incompleto'), ('120713', 'Fund. completo'),
           ('120714', 'Médio incompleto'), ('120715', 'Médio completo'),
           ('99712', 'Superior incompleto'), ('99713', 'Superior completo')
)
SELECT escolaridade,
       round_even(sum(valor) FILTER (cell['D4C'] = '5') / nullif(sum(valor), 0) * 100 * 100, 0) / 100
           AS participacao_feminina_pct
FROM ${cube_cells} JOIN levels ON cell['D5C'] = code
WHERE file_name = 'pnad_7322.json' AND cell['D3C'] = '140' AND cell['D4C'] IN ('4', '5')
  AND valor IS NOT NULL AND v NOT LIKE '%,%'
GROUP BY escolaridade
HAVING bool_or(cell['D4C'] = '5')
