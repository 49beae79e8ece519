-- Hires and separations with every label that the analyses group by.
SELECT movements.* REPLACE (
           CASE sexo WHEN 1 THEN 'Masculino' WHEN 3 THEN 'Feminino' END AS sexo,
           nullif(cbo_2002, '') AS cbo_2002, nullif(cnae_2_subclasse, '') AS cnae_2_subclasse),
       band AS faixa_etaria, setor
FROM movements
LEFT JOIN ${age_bands} USING (idade)
LEFT JOIN ${industry_sectors} USING (cnae_2_subclasse)
