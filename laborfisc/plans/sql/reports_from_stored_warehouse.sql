WITH reports (report, row_key, measures, numbers) AS (
    SELECT 'olap_slice', concat_ws('|', mes), ['total'],
           [total]::DOUBLE[] FROM ${olap_slice}
    UNION ALL
    SELECT 'olap_dice', concat_ws('|', sigla_uf, descricao), ['total'],
           [total]::DOUBLE[] FROM ${olap_dice}
    UNION ALL
    SELECT 'olap_rollup', concat_ws('|', ano), ['total_nacional'],
           [total_nacional]::DOUBLE[] FROM ${olap_rollup}
    UNION ALL
    SELECT 'olap_drilldown', concat_ws('|', ano, mes), ['total'],
           [total]::DOUBLE[] FROM ${olap_drilldown}
    UNION ALL
    SELECT 'kpi_total_and_growth', concat_ws('|', 'all'), ['total', 'total_trillions', 'total_base', 'total_target', 'growth_pct'],
           [total, total_trillions, total_base, total_target, growth_pct]::DOUBLE[] FROM ${kpi_total_and_growth}
    UNION ALL
    SELECT 'kpi_state_share', concat_ws('|', sigla_uf), ['total', 'total_billions', 'share_pct'],
           [total, total_billions, share_pct]::DOUBLE[] FROM ${kpi_state_share}
    UNION ALL
    SELECT 'kpi_tax_mix', concat_ws('|', descricao), ['total', 'total_billions', 'share_pct'],
           [total, total_billions, share_pct]::DOUBLE[] FROM ${kpi_tax_mix}
    UNION ALL
    SELECT 'kpi_per_capita', concat_ws('|', sigla_uf, ano), ['total', 'per_capita'],
           [total, per_capita]::DOUBLE[] FROM ${kpi_per_capita}
    UNION ALL
    SELECT 'monthly_by_state', concat_ws('|', ano, mes, sigla_uf), ['total', 'total_billions'],
           [total, total_billions]::DOUBLE[] FROM ${monthly_by_state}
    UNION ALL
    SELECT 'state_growth', concat_ws('|', sigla_uf), ['total_base', 'total_target', 'growth_pct'],
           [total_base, total_target, growth_pct]::DOUBLE[] FROM ${state_growth}
    UNION ALL
    SELECT 'import_share_by_region', concat_ws('|', regiao), ['total_import', 'total', 'share_pct'],
           [total_import, total, share_pct]::DOUBLE[] FROM ${import_share_by_region}
    UNION ALL
    SELECT 'excise_seasonality', concat_ws('|', ano, mes, descricao), ['total'],
           [total]::DOUBLE[] FROM ${excise_seasonality}
    UNION ALL
    SELECT 'pareto_states', concat_ws('|', sigla_uf), ['total', 'share_acumulado'],
           [total, share_acumulado]::DOUBLE[] FROM ${pareto_states}
    UNION ALL
    SELECT 'beverage_monthly_weight', concat_ws('|', ano, mes), ['total_geral', 'valor_bebidas', 'peso_pct'],
           [total_geral, valor_bebidas, peso_pct]::DOUBLE[] FROM ${beverage_monthly_weight}
    UNION ALL
    SELECT 'beverage_season_contrast', concat_ws('|', 'all'), ['media_verao', 'media_inverno', 'diferenca_pp'],
           [media_verao, media_inverno, diferenca_pp]::DOUBLE[] FROM ${beverage_season_contrast}
    UNION ALL
    SELECT 'dominant_tax', concat_ws('|', sigla_uf), ['share_pct'],
           [share_pct]::DOUBLE[] FROM ${dominant_tax}
    UNION ALL
    SELECT 'month_concentration', concat_ws('|', ano, mes), ['total', 'total_billions', 'total_all_years'],
           [total, total_billions, total_all_years]::DOUBLE[] FROM ${month_concentration}
    UNION ALL
    SELECT 'tax_volatility', concat_ws('|', descricao), ['cv'],
           [cv]::DOUBLE[] FROM ${tax_volatility}
)
SELECT report, row_key, unnest(measures) AS measure, unnest(numbers) AS value FROM reports
