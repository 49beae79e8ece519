"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from laborfisc.llm.words import iter_text_batches
from laborfisc.session import with_settings
from laborfisc.sources.scratch import materialize

TextMeasure = Callable[[list[bytes]], Mapping[str, Sequence]]

BATCH_BYTES = 4 * 2**20

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def limit_arrow_batch_size(df: DataFrame, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Return the DataFrame in a separate session that limits Arrow batches to `max_bytes`.

    Spark's default of 10,000 rows per batch suits small rows. With documents, a batch reaches tens
    of megabytes, and both the JVM and the Python worker hold several off-heap copies of it.
    """
    spark = df.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    session = with_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": max_bytes}
    )
    df.createGlobalTempView(view)
    try:
        return session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any columns of the same name."""
    names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in names}).drop(
        struct_col
    )


def add_text_metrics(
    docs: DataFrame,
    text_col: str,
    fields: Mapping[str, pa.DataType],
    metrics_fn: TextMeasure,
) -> DataFrame:
    """Add the columns that `metrics_fn` computes over small batches of whole texts.

    Null text is treated as empty. Only the text is sent to Python; other columns stay in the JVM.
    """
    struct_type = pa.struct(fields)

    @F.arrow_udf(from_arrow_type(struct_type))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], struct_type)]
        for metrics in map(metrics_fn, iter_text_batches(texts)):
            columns = [
                pa.array(metrics[field.name], field.type) for field in struct_type
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=list(struct_type)))
        return pa.concat_arrays(chunks)

    temp_col = unique_column_name(docs, "measured")
    return flatten_struct(
        docs.withColumn(temp_col, compute_metrics(F.col(text_col).cast("string"))),
        temp_col,
    )


def add_global_rank(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add `rank`, an exact 1-based global row number, without a single-partition sort.

    Range partitions are sorted in parallel and materialized. The cumulative row count of the
    preceding partitions gives each partition's offset.
    """
    row_id_col = unique_column_name(df, "place")
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(row_id_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(row_id_col, _ROW_BITS)
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offset_col = unique_column_name(df, "start")
    offsets = (
        sorted_df.groupBy(partition_id.alias("part"))
        .count()
        .withColumn("earlier", offset)
    )
    offsets = offsets.select(F.struct("part", "earlier").alias(offset_col))
    rank = F.col(offset_col)["earlier"] + F.col(row_id_col) % 2**_ROW_BITS + 1
    joined = sorted_df.join(
        F.broadcast(offsets), partition_id == F.col(offset_col)["part"]
    )
    return joined.withColumn("rank", rank).drop(row_id_col, offset_col)


def compute_num_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions of at most `partition_size` needed, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))


def hash_partition_id(n_partitions: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a 0-based partition id, so that task retries assign rows identically."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_partitions))
