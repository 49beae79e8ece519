"""Record-level quality checks, column profiling and code repair impact for the large sources."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc.functions.arithmetic import ratio, sum_or_zero
from laborfisc.functions.labels import (
    INDUSTRY_DIGITS,
    OCCUPATION_DIGITS,
    age_band,
    restore_leading_zero,
    sector,
    text_array,
)
from laborfisc.functions.text import is_digits
from laborfisc.labour.measures import WAGE_COL
from laborfisc.operators.copies import distinct_row_keys
from laborfisc.operators.stacking import union_by_name

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
_MERGE_GROUPS = 512


def flaw_counts(records: DataFrame, sex_codes: Iterable[int], wage: str) -> DataFrame:
    """Count duplicate raw records and failures of each quality check, per year.

    Check failures are aggregated map-side. Only duplicate detection shuffles records.
    """
    issue_conditions = {
        "n_no_state": F.isnull("sigla_uf"),
        "n_bad_sex": F.isnull("sexo") | ~F.col("sexo").isin(*sex_codes),
        "n_bad_age": F.isnull(age_band("idade")),
        "n_no_wage": F.isnull(wage),
        "n_zero_wage": F.col(wage) <= 0,
        "n_bad_occupation": ~is_digits("cbo_2002", OCCUPATION_DIGITS),
        "n_bad_industry": ~is_digits("cnae_2_subclasse", INDUSTRY_DIGITS),
    }
    issue_flags = [
        condition.cast("int").alias(name)
        for name, condition in issue_conditions.items()
    ]
    flagged = records.select("ano", F.lit(1).alias("n_rows"), *issue_flags)
    distinct_keys = distinct_row_keys(records, "ano").withColumn("n_distinct", F.lit(1))
    counts = union_by_name([flagged, distinct_keys])
    return counts.groupBy("ano").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - F.sum("n_distinct")).alias("n_repeats"),
        *[sum_or_zero(name).alias(name) for name in issue_conditions],
    )


def column_profile(table: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts per column in a single scan.

    HyperLogLog sketches are merged in two stages so that no single task receives all of them.
    """
    column_names = table.columns
    # Hash in a separate projection so it benefits from codegen, which sketch aggregation does not.
    hashed = table.selectExpr(
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
        *[
            f"nvl2(`{name}`, xxhash64(`{name}`), NULL) AS c{i}"
            for i, name in enumerate(column_names)
        ],
    )
    sketch_exprs = ", ".join(
        f"struct(count(c{i}), hll_sketch_agg(c{i}, {_SKETCH_BITS}))"
        for i in range(len(column_names))
    )
    profiles = (
        hashed.groupBy("merge_group")
        .agg(F.count("*").alias("rows"), F.expr(f"array({sketch_exprs}) AS sketches"))
        .selectExpr("rows", "posexplode(sketches)")
        .select("rows", F.get(text_array(column_names), "pos"), "col.*")
        .toDF("rows", "column_name", "filled", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.expr("sum(rows - filled) AS n_nulls"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
        )
    )
    all_columns = table.sparkSession.tvf.explode(text_array(column_names)).toDF(
        "column_name"
    )
    return all_columns.join(profiles, "column_name", "left").fillna(0)


def industry_code_repairs(links: DataFrame) -> DataFrame:
    """Compute link counts and mean wages by sector before and after restoring leading zeros."""
    totals_by_code = (
        links.filter("cnae_2_subclasse != ''")
        .groupBy("cnae_2_subclasse")
        .agg(
            F.count("*").alias("n"),
            F.sum(WAGE_COL).alias("wages"),
            F.count(WAGE_COL).alias("n_wages"),
        )
    )
    sector_columns = {
        "setor_raw": sector("cnae_2_subclasse"),
        "setor_repaired": sector(restore_leading_zero("cnae_2_subclasse")),
    }
    return (
        totals_by_code.withColumns(sector_columns)
        .groupBy(*sector_columns)
        .agg(
            F.sum("n").alias("n_vinculos"),
            ratio(F.sum("wages"), F.sum("n_wages")).alias("salario_medio"),
        )
    )
