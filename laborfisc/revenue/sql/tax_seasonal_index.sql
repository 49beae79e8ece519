WITH months AS (
    SELECT descricao, mes, ano * 12 + mes AS t, sum(added) AS total FROM ${tax_amounts} GROUP BY ALL
), trends AS (
    SELECT centre.descricao, centre.mes, centre.t, centre.total,
           sum(near.total * if(abs(near.t - centre.t) = 6, 1, 2))::DOUBLE / 24 AS trend
    FROM months AS centre
    JOIN months AS near ON near.descricao = centre.descricao AND abs(near.t - centre.t) <= 6
    GROUP BY ALL
    HAVING count(*) = 13
)
SELECT descricao, mes, count(*) AS n_years, avg(total::DOUBLE / trend) AS seasonal_index
FROM trends
WHERE trend <> 0
GROUP BY ALL
