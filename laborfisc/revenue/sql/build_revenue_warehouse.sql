SELECT ano * 10000 + mes * 100 + 1 AS sk_tempo, sk_localidade, amounts.sigla_uf,
       list_position(['imposto_importacao', 'ipi_fumo', 'ipi_bebidas', 'ipi_automoveis',
                      'cide_combustiveis', 'irpf', 'irpj_demais_empresas', 'cofins', 'pis_pasep'],
                     bk_tributo) AS sk_tributo,
       valor
FROM ${tax_amounts} AS amounts
JOIN ${dim_location} AS locations ON amounts.sigla_uf IS NOT DISTINCT FROM locations.sigla_uf
