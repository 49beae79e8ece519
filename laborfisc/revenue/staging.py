"""Stage the tax offices' monthly returns (one column per tax) for the star schema and reports."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborfisc.codes import TAXES
from laborfisc.errors import JobError
from laborfisc.functions.arithmetic import MONEY_TOTAL_TYPE
from laborfisc.functions.labels import tax_description
from laborfisc.operators.joins import broadcast_if_small
from laborfisc.sources.tables import locate_source, read_source

YEARS = range(2016, 2025)
STATE_MONTH = ("ano", "mes", "sigla_uf")
POOLED_TAXES = "outros_tributos"


def read_returns(
    spark: SparkSession, source_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Read the tax returns for the given years."""
    return filter_years(read_source(spark, source_dir, "revenue_wide"), years)


def filter_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter rows to the given years."""
    return df.filter(F.col("ano").isin(*years))


def extraction_metadata(
    spark: SparkSession, source_dir: str, years: Sequence[int]
) -> dict[str, object]:
    """Return the revenue source path, years and extraction timestamp for downstream manifests."""
    path, _ = locate_source(spark, source_dir, "revenue_wide")
    return {
        "origin": path,
        "years": list(years),
        "extracted_at": datetime.now(UTC).isoformat(timespec="seconds"),
    }


def states(state_directory: DataFrame) -> DataFrame:
    """Return the deduplicated state directory as `sigla_uf`, `nome_uf` and `regiao`."""
    return state_directory.selectExpr(
        "sigla AS sigla_uf", "nome AS nome_uf", "regiao"
    ).distinct()


def with_states(totals: DataFrame, state_directory: DataFrame) -> DataFrame:
    """Add state name and region to aggregated rows; both are null for unmatched states."""
    return totals.join(states(state_directory), "sigla_uf", "left")


def stage(returns: DataFrame, state_directory: DataFrame) -> DataFrame:
    """Enrich each tax return with its state name and region, keeping the nine tax columns."""
    enriched_df = returns.join(
        broadcast_if_small(states(state_directory)), "sigla_uf", "left"
    )
    return enriched_df.select(*STATE_MONTH, "nome_uf", "regiao", *TAXES)


def validate_taxes(taxes: list[str]) -> list[str]:
    """Return `taxes` unchanged, or raise `JobError` if it is empty or contains an unknown tax."""
    if not taxes or not set(taxes) <= set(TAXES):
        raise JobError(f"Choose one or more of the taxes {', '.join(TAXES)}")
    return taxes


def tax_totals(
    returns: DataFrame,
    group_cols: Sequence[str] = STATE_MONTH,
    taxes: Sequence[str] = TAXES,
    pooled: Sequence[str] = (),
) -> DataFrame:
    """Return the sum `valor` (null if all amounts are null) and `n_amounts` per group and tax.

    Aggregates in wide format so that only the totals are unpivoted. Taxes that a report does not
    break out can be listed in `pooled` to combine them into one row using a single sum.
    """
    validate_taxes([*taxes, *pooled])
    amount_exprs = {tax: tax for tax in taxes}
    if pooled:
        pooled_sum = " + ".join(f"zeroifnull({tax})" for tax in pooled)
        amount_exprs[POOLED_TAXES] = (
            f"if(coalesce({', '.join(pooled)}) IS NULL, NULL, {pooled_sum})"
        )
    agg_exprs = [
        F.expr(
            f"struct('{name}', CAST(sum({amount}) AS {MONEY_TOTAL_TYPE}), count({amount}))"
        )
        for name, amount in amount_exprs.items()
    ]
    return (
        returns.groupBy(*group_cols)
        .agg(F.array(*agg_exprs).alias("sums"))
        .selectExpr(*group_cols, "inline_outer(sums) AS (bk_tributo, valor, n_amounts)")
        .withColumn("descricao", tax_description("bk_tributo"))
    )
