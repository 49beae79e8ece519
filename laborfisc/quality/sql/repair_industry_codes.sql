SELECT links.setor AS setor_raw, repaired.setor AS setor_repaired, count(*) AS n_vinculos,
       avg(wage)::DOUBLE AS salario_medio
FROM ${labelled_links} AS links
JOIN ${industry_sectors} AS repaired ON repaired.cnae_2_subclasse = if(
    regexp_full_match(links.cnae_2_subclasse, ' *[0-9]{6} *'),
    '0' || trim(links.cnae_2_subclasse), links.cnae_2_subclasse)
GROUP BY ALL
