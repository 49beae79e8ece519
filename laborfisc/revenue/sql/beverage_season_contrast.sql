SELECT avg(peso_pct) FILTER (mes IN (12, 1, 2)) AS media_verao,
       avg(peso_pct) FILTER (mes IN (6, 7, 8)) AS media_inverno,
       media_verao - media_inverno AS diferenca_pp
FROM ${beverage_monthly_weight}
