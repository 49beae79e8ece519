"""Audit each collecting office's tax returns before they are loaded into the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborfisc.codes import TAXES
from laborfisc.functions.arithmetic import money_total


def return_audit(returns: DataFrame) -> DataFrame:
    """Report missing months, supplementary and duplicate returns, and duplicated amounts per office.

    A return is expected for every month from an office's first filing to the latest month filed by
    any office. To limit skew, returns are deduplicated and pre-aggregated by month before grouping
    by office, so each office sends at most one row per month to a task.
    """
    month_index = F.expr("ano * 12 + mes - 1")
    amount = F.expr(" + ".join(f"zeroifnull({tax})" for tax in TAXES))
    deduplicated = returns.groupBy(*returns.columns).agg(
        F.count("*").alias("n"), (F.sum(amount) - amount).alias("repeated")
    )
    monthly_stats = deduplicated.groupBy("id_unidade", month_index.alias("month")).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_distinct"),
        F.sum("repeated").alias("repeated"),
    )
    office_stats = monthly_stats.groupBy("id_unidade").agg(
        F.sum("n").alias("n_returns"),
        F.sum("n_distinct").alias("n_distinct"),
        money_total("repeated").alias("repeated_amount"),
        F.sort_array(F.collect_list("month")).alias("filed"),
    )
    office_stats = office_stats.withColumn(
        "latest", returns.agg(F.max(month_index)).scalar()
    )
    next_filed_months = F.expr("array_append(slice(filed, 2, size(filed)), latest + 1)")
    gaps = F.zip_with(
        "filed", next_filed_months, lambda month, next_month: next_month - month - 1
    )
    return office_stats.select(
        "id_unidade",
        "n_returns",
        _to_year_month(F.array_min("filed")).alias("first_month"),
        _to_year_month(F.array_max("filed")).alias("last_month"),
        F.expr("bigint(latest - array_min(filed) + 1 - size(filed)) AS n_missing"),
        F.array_max(gaps).cast("bigint").alias("longest_gap"),
        F.expr("n_returns - n_distinct AS n_repeats"),
        F.expr("n_distinct - size(filed) AS n_supplementary"),
        "repeated_amount",
    )


def _to_year_month(month_index: Column) -> Column:
    return (F.floor(month_index / 12) * 100 + month_index % 12 + 1).cast("int")
