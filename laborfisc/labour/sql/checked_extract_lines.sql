-- The lines of both registers' CSV files with their first flaw, null on a good line.
WITH wanted AS (
    SELECT *, 'movements' AS source, 'salario_mensal' AS wage,
           ['ano', 'mes', 'sexo', 'idade', 'grau_instrucao', 'tipo_movimentacao',
            'saldo_movimentacao', 'salario_mensal'] AS numbers
    FROM ${extract_lines}
    WHERE regexp_full_match(file_name, 'caged_[0-9].*[.]csv')
    UNION ALL
    SELECT *, 'links', 'valor_remuneracao_media',
           ['ano', 'sexo', 'idade', 'valor_remuneracao_media', 'grau_instrucao_apos_2005']
    FROM ${extract_lines}
    WHERE regexp_full_match(file_name, 'rais_.*[.]csv')
)
SELECT source, file_name, line, CASE WHEN fields IS NOT NULL THEN map(names, fields) END AS field,
       CASE WHEN fields IS NULL THEN 'wrong field count'
            ELSE 'bad ' || list_filter(numbers, lambda name: NOT regexp_full_match(
                fields[list_position(names, name)],
                if(name = wage, '-?[0-9]{1,16}([.][0-9]{1,2})?', '-?[0-9]{1,9}([.]0)?')))[1]
       END AS flaw
FROM wanted
