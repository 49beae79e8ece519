"""Streaming sinks with exactly-once semantics across restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from laborfisc.operators.merge import upsert
from laborfisc.sources.formats import PARQUET
from laborfisc.sources.lake import Lake, Table


def append_stream(
    df: DataFrame,
    lake: Lake,
    name: str,
    partition_by: Sequence[str],
    interval: str | None = None,
) -> DataFrame:
    """Append a stream to a Parquet table and return the table.

    Spark's file sink logs the files of each committed batch, and readers see only those.
    """
    path = f"{lake.root}/live/{name}"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    _run_stream(writer, lake, name, interval)
    return PARQUET.read(lake.spark, path, df.schema)


def upsert_stream(
    df: DataFrame,
    lake: Lake,
    name: str,
    keys: Sequence[str],
    interval: str | None = None,
) -> DataFrame:
    """Upsert the results of a streaming aggregation into a table and return the table.

    Each batch contains the full new values of the updated groups, so replaying it is idempotent.
    There is no watermark: late data is never dropped, and state grows with groups, not rows.
    The table is partitioned by `ano`, and each batch overwrites only the affected years.
    """
    table = Table(lake.spark, f"{lake.root}/live/{name}", sole_writer=True)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = batch_df.persist()
        try:
            years = batch_df.agg(F.collect_set("ano")).first()[0]
            if table.exists():
                merged_df = upsert(
                    table.read().filter(F.col("ano").isin(years)), batch_df, keys
                )
            rebalanced_df = merged_df.hint("rebalance", "ano")
            table.replace_partitions(rebalanced_df, "ano", years, batch_id=batch_id)
        finally:
            batch_df.unpersist()

    _run_stream(
        df.writeStream.outputMode("update").foreachBatch(merge_batch),
        lake,
        name,
        interval,
    )
    return table.read() if table.exists() else PARQUET.read(lake.spark, [], df.schema)


def _run_stream(
    writer: DataStreamWriter, lake: Lake, name: str, interval: str | None
) -> None:
    """Process the available data and return or, given a trigger `interval`, run until stopped."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{lake.root}/checkpoints/{name}"
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
