-- The band of every age that has one.
SELECT idade::INT AS idade,
       CASE WHEN idade < 18 THEN '<18' WHEN idade < 25 THEN '18-24' WHEN idade < 30 THEN '25-29'
            WHEN idade < 40 THEN '30-39' WHEN idade < 50 THEN '40-49' WHEN idade < 60 THEN '50-59'
            ELSE '60+' END AS band
FROM range(1, 121) AS ages (idade)
