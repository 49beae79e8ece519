"""Incremental restatement of the monthly job flow for late-arriving hires and separations.

The table stores sums and counts rather than means. Each late batch is aggregated separately and
added to those totals, so previously processed records never need to be read again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc.labour.gold import (
    FLOW_KEYS,
    finalize_flow_balance,
    aggregate_flow_totals,
)
from laborfisc.operators.merge import add_totals
from laborfisc.sources.lake import Table


def initialize_flow_table(table: Table, movements: DataFrame) -> DataFrame:
    """Initialize the flow table from normalized on-time movements."""
    return table.replace(_aggregate_on_time_totals(movements), batches=[])


def rebuild_flow_table(
    table: Table, on_time_df: DataFrame, late_df: DataFrame, batch_id: str
) -> DataFrame:
    """Rebuild from on-time movements and one late batch. Both become visible in a single commit."""
    totals = add_totals(
        _aggregate_on_time_totals(on_time_df),
        _aggregate_late_totals(late_df),
        FLOW_KEYS,
    )
    return table.replace(totals, batches=[batch_id])


def merge_late_movements(
    table: Table, movements: DataFrame, batch_id: str
) -> DataFrame:
    """Merge a batch of late movements into the flow table, skipping it if already merged.

    The batch ID is committed atomically with the new totals, so retries are idempotent.
    """
    merged_batch_ids = table.notes()["batches"]
    if batch_id in merged_batch_ids:
        return table.read()
    totals = add_totals(table.read(), _aggregate_late_totals(movements), FLOW_KEYS)
    return table.replace(totals, batches=[*merged_batch_ids, batch_id])


def build_restatement(totals: DataFrame) -> DataFrame:
    """Return the flow balance, marking each group as inserted, updated or unchanged by late data."""
    action = (
        F.when(F.col("n_late") == 0, "unchanged")
        .when(F.col("n_late") == F.col("n_movements"), "inserted")
        .otherwise("updated")
    )
    return finalize_flow_balance(
        totals.withColumn("action", action), "n_late", "action"
    )


def _aggregate_on_time_totals(movements: DataFrame) -> DataFrame:
    return aggregate_flow_totals(movements).withColumn(
        "n_late", F.lit(0).cast("bigint")
    )


def _aggregate_late_totals(movements: DataFrame) -> DataFrame:
    return aggregate_flow_totals(movements).withColumn("n_late", F.col("n_movements"))
