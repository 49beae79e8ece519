SELECT ano, mes, sigla_uf, nome AS nome_uf, regiao, imposto_importacao, ipi_fumo, ipi_bebidas,
       ipi_automoveis, cide_combustiveis, irpf, irpj_demais_empresas, cofins, pis_pasep
FROM revenue_wide LEFT JOIN (FROM state_directory GROUP BY ALL) ON sigla = sigla_uf
WHERE ano BETWEEN 2016 AND 2024
