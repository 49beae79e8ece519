SELECT bk_tributo, count(*) AS n_months,
       sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) * 100 AS forecast_error_pct,
       sum(abs(year_before - actual))::DOUBLE / nullif(sum(abs(actual)), 0) * 100 AS naive_error_pct
FROM ${yearly_forecasts}
WHERE year = 2023 AND actual IS NOT NULL AND year_before IS NOT NULL
GROUP BY bk_tributo
