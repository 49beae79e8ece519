SELECT * REPLACE (coalesce(valor, 0) AS valor),
       TIMESTAMP '2025-01-01 00:00:00' AS dt_carga, 'revenue_wide' AS origem_extracao
FROM ${build_revenue_warehouse}
