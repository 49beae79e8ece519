"""Monthly revenue time series analysis: seasonality, volatility and forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborfisc.codes import TAXES
from laborfisc.functions import all_not_null
from laborfisc.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    exact_mean,
    growth_pct,
    money_total,
    percent,
    ratio,
)
from laborfisc.functions.periods import month_label, month_start, season
from laborfisc.operators.ranking import top_n
from laborfisc.revenue.indicators import matching_tax_amount, totals_by
from laborfisc.revenue.staging import STATE_MONTH

EXCISE_GOODS = ("AUTOMOVEIS", "BEBIDAS", "FUMO")


def month_concentration(revenue: DataFrame) -> DataFrame:
    """Return each month's total along with that calendar month's total across all years."""
    all_years_total = (
        F.sum("total").over(Window.partitionBy("mes")).cast(MONEY_TOTAL_TYPE)
    )
    return totals_by(revenue, "ano", "mes").select(
        "ano",
        "mes",
        month_label("mes").alias("nome_mes"),
        "total",
        "total_billions",
        all_years_total.alias("total_all_years"),
    )


def taxes_for_goods(goods: Sequence[str]) -> list[str]:
    """Return the taxes whose description contains any of `goods` (case-sensitive)."""
    return [
        tax
        for tax in TAXES
        if any(good in tax.upper().replace("_", " ") for good in goods)
    ]


def excise_seasonality(
    revenue: DataFrame, goods: Sequence[str] = EXCISE_GOODS
) -> DataFrame:
    """Return monthly national totals for the taxes on the given goods."""
    excise_df = revenue.filter(F.col("bk_tributo").isin(taxes_for_goods(goods)))
    return totals_by(excise_df, "ano", "mes", "descricao").drop("total_billions")


def beverage_monthly_weight(revenue: DataFrame) -> DataFrame:
    """Return the beverage tax as a percentage of each month's revenue, labeled with the season."""
    monthly_df = revenue.groupBy("ano", "mes").agg(
        money_total("valor").alias("total_geral"),
        money_total(matching_tax_amount("BEBIDAS")).alias("valor_bebidas"),
    )
    return monthly_df.select(
        "ano",
        "mes",
        month_start("ano", "mes").alias("data"),
        season("mes").alias("estacao"),
        "total_geral",
        "valor_bebidas",
        percent("valor_bebidas", "total_geral").alias("peso_pct"),
    )


def beverage_season_contrast(revenue: DataFrame) -> DataFrame:
    """Return one row comparing the unweighted mean beverage tax share in summer and winter."""
    summer_avg, winter_avg = (
        F.avg(F.when(F.col("estacao") == name, F.col("peso_pct")))
        for name in ("Verão", "Inverno")
    )
    return beverage_monthly_weight(revenue).agg(
        summer_avg.alias("media_verao"),
        winter_avg.alias("media_inverno"),
        (summer_avg - winter_avg).alias("diferenca_pp"),
    )


def tax_volatility(revenue: DataFrame, count: int = 5) -> DataFrame:
    """Return the taxes with the highest coefficient of variation across states and months.

    State-months with only null amounts are excluded rather than treated as zero.
    """
    monthly_df = revenue.groupBy("descricao", *STATE_MONTH).agg(
        F.sum("valor").alias("valor")
    )
    tax_stats = monthly_df.groupBy("descricao").agg(
        F.count("valor").alias("n"),
        ratio(F.stddev_samp("valor"), exact_mean("valor")).alias("cv"),
    )
    return top_n(tax_stats, count, F.desc("cv"), "descricao")


def tax_seasonal_index(revenue: DataFrame) -> DataFrame:
    """Return the mean ratio to the centered 12-month moving average, per tax and calendar month.

    The moving average requires a full 13-month window and gives both endpoints half weight.
    """
    tax_window = Window.partitionBy("descricao").orderBy(_month_number())
    window_13m = tax_window.rangeBetween(-6, 6)
    window_11m = tax_window.rangeBetween(-5, 5)
    trend = ratio(
        F.sum("total").over(window_13m) + F.sum("total").over(window_11m), F.lit(24)
    )
    trend_ratio = F.when(F.count("*").over(window_13m) == 13, ratio("total", trend))
    return (
        totals_by(revenue, "descricao", "ano", "mes")
        .withColumn("to_trend", trend_ratio)
        .filter(all_not_null("to_trend"))
        .groupBy("descricao", "mes")
        .agg(F.count("*").alias("n_years"), F.avg("to_trend").alias("seasonal_index"))
    )


def year_to_date(revenue: DataFrame, first_year: int) -> DataFrame:
    """Return running totals per state and tax from `first_year` through the latest month with data.

    Missing months are filled with 0. Year-over-year comparisons and rolling 12-month sums are null
    when they would need data from before `first_year`.
    """
    series_keys = ["sigla_uf", "bk_tributo"]
    month_index = _month_number() - 1
    by_series = totals_by(
        revenue.filter(all_not_null("sigla_uf")), *series_keys, "ano", "mes"
    ).groupBy(*series_keys)
    by_series = by_series.agg(
        F.map_from_entries(F.collect_list(F.struct(month_index, "total"))).alias(
            "totals"
        ),
        F.max(month_index).alias("latest"),
    )
    monthly_df = (
        by_series.withColumn("latest", F.max("latest").over(Window.partitionBy()))
        .withColumn("number", F.explode(F.sequence(F.lit(first_year * 12), "latest")))
        .selectExpr(
            *series_keys,
            "int(number DIV 12) AS ano",
            "number % 12 + 1 AS mes",
            "zeroifnull(totals[number]) AS total",
        )
    )
    series_window = Window.partitionBy(*series_keys).orderBy("ano", "mes")
    total_ytd = F.sum("total").over(
        Window.partitionBy(*series_keys, "ano").orderBy("mes")
    )
    total_12m = (
        F.sum("total").over(series_window.rowsBetween(-11, 0)).cast(MONEY_TOTAL_TYPE)
    )
    return (
        monthly_df.withColumn("total_ytd", total_ytd.cast(MONEY_TOTAL_TYPE))
        .withColumn("previous_ytd", F.lag("total_ytd", 12).over(series_window))
        .withColumn("growth_ytd_pct", growth_pct("previous_ytd", "total_ytd"))
        .withColumn(
            "total_12m", F.when(F.row_number().over(series_window) >= 12, total_12m)
        )
    )


def forecast(revenue: DataFrame, year: int = 2024, min_points: int = 24) -> DataFrame:
    """Forecast monthly revenue in `year` per state and tax, with `actual` amounts where available.

    Fits a linear trend with one intercept per calendar month to the log of earlier years' positive
    monthly totals. The least-squares slope equals the pooled slope within calendar months, so one
    aggregation fits all series. A series needs at least `min_points` observations covering all
    twelve calendar months.
    """
    return _fitted_months(revenue, year, min_points).drop("year_before")


def backtest(revenue: DataFrame, year: int, min_points: int = 24) -> DataFrame:
    """Return the forecast's weighted absolute percentage error (WAPE) per tax for a past year.

    `naive_error_pct` is the same metric for a seasonal naive baseline that repeats the prior year.
    """
    forecast_df = _fitted_months(revenue, year, min_points).filter(
        all_not_null("actual", "year_before")
    )

    def compute_wape(prediction_col: str) -> Column:
        return percent(
            F.sum(F.abs(F.col(prediction_col) - F.col("actual"))),
            F.sum(F.abs("actual")),
        )

    return forecast_df.groupBy("bk_tributo").agg(
        F.count("*").alias("n_months"),
        compute_wape("forecast").alias("forecast_error_pct"),
        compute_wape("year_before").alias("naive_error_pct"),
    )


def _fitted_months(revenue: DataFrame, year: int, min_points: int) -> DataFrame:
    series_keys = ["sigla_uf", "bk_tributo"]
    total = F.col("total")
    month_offset = _month_number() - year * 12
    log_total = F.when((F.col("ano") < year) & (total > 0), F.ln(total))
    monthly_stats = (
        totals_by(revenue.filter(all_not_null("sigla_uf")), *series_keys, "ano", "mes")
        .groupBy(*series_keys, "mes")
        .agg(
            F.count(log_total).alias("points"),
            F.regr_avgx(log_total, month_offset).alias("mean_time"),
            F.avg(log_total).alias("mean_log"),
            F.regr_sxx(log_total, month_offset).alias("sxx"),
            F.regr_sxy(log_total, month_offset).alias("sxy"),
            F.max(F.when(F.col("ano") == year, total)).alias("actual"),
            F.max(F.when(F.col("ano") == year - 1, total)).alias("year_before"),
        )
        .filter("points > 0")
    )
    series_window = Window.partitionBy(*series_keys)
    has_enough_data = (F.count("*").over(series_window) == 12) & (
        F.sum("points").over(series_window) >= min_points
    )
    slope = ratio(F.sum("sxy").over(series_window), F.sum("sxx").over(series_window))
    forecast_expr = "exp(mean_log + slope * (mes - mean_time)) AS forecast"
    return (
        monthly_stats.withColumns({"usable": has_enough_data, "slope": slope})
        .filter("usable")
        .selectExpr(*series_keys, "mes", forecast_expr, "actual", "year_before")
    )


def _month_number() -> Column:
    return F.expr("ano * 12 + mes")
