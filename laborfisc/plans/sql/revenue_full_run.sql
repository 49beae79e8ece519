SELECT 'table' AS kind, 'dim_tempo' AS dataset, DATE '2026-01-01' - DATE '2016-01-01' AS n_rows
UNION ALL SELECT 'table', 'dim_localidade', count(*) FROM ${dim_location}
UNION ALL SELECT 'table', 'dim_tributo', 9
UNION ALL SELECT 'table', 'fato', count(*) FROM ${tax_amounts}
UNION ALL SELECT 'report', 'olap_slice', count(*) FROM ${olap_slice}
UNION ALL SELECT 'report', 'olap_dice', count(*) FROM ${olap_dice}
UNION ALL SELECT 'report', 'olap_rollup', count(*) FROM ${olap_rollup}
UNION ALL SELECT 'report', 'olap_drilldown', count(*) FROM ${olap_drilldown}
UNION ALL SELECT 'report', 'kpi_total_and_growth', count(*) FROM ${kpi_total_and_growth}
UNION ALL SELECT 'report', 'kpi_state_share', count(*) FROM ${kpi_state_share}
UNION ALL SELECT 'report', 'kpi_tax_mix', count(*) FROM ${kpi_tax_mix}
UNION ALL SELECT 'report', 'kpi_per_capita', count(*) FROM ${kpi_per_capita}
UNION ALL SELECT 'report', 'monthly_by_state', count(*) FROM ${monthly_by_state}
UNION ALL SELECT 'report', 'state_growth', count(*) FROM ${state_growth}
UNION ALL SELECT 'report', 'import_share_by_region', count(*) FROM ${import_share_by_region}
UNION ALL SELECT 'report', 'excise_seasonality', count(*) FROM ${excise_seasonality}
UNION ALL SELECT 'report', 'pareto_states', count(*) FROM ${pareto_states}
UNION ALL SELECT 'report', 'beverage_monthly_weight', count(*) FROM ${beverage_monthly_weight}
UNION ALL SELECT 'report', 'beverage_season_contrast', count(*) FROM ${beverage_season_contrast}
UNION ALL SELECT 'report', 'dominant_tax', count(*) FROM ${dominant_tax}
UNION ALL SELECT 'report', 'month_concentration', count(*) FROM ${month_concentration}
UNION ALL SELECT 'report', 'tax_volatility', count(*) FROM ${tax_volatility}
