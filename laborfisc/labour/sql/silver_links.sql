SELECT ano, sigla_uf, sexo, idade, cbo_2002, cnae_2_subclasse, wage AS valor_remuneracao_media,
       education AS grau_instrucao_apos_2005, band AS faixa_etaria_calculada
FROM ${labelled_links}
