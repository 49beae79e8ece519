-- The household-survey cells of the South that the collection keeps.
SELECT *, if(nc = '3', uf_cod, regiao_cod) AS territorio
FROM ${cube_cells}
WHERE sexo_cod IN ('4', '5')
  AND (file_name IN ('pnad_4093.json', 'pnad_5436.json') AND nc = '3'
           AND uf_cod IN ('41', '42', '43') AND regexp_full_match(periodo, '202[0-5]0[1-4]')
       OR file_name = 'pnad_7322.json' AND nc = '2'
           AND regiao_cod = '4' AND regexp_full_match(periodo, '202[0-4]'))
