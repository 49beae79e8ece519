"""Read landed CSV extracts whose columns vary between files.

Spark's CSV reader matches columns by position and would silently misalign them. This module
resolves columns by name from each file's header and keeps malformed lines with a rejection reason.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborfisc.functions.labels import text_array
from laborfisc.functions.text import csv_fields, parse_as
from laborfisc.operators.joins import materialize_for_join
from laborfisc.operators.parsing import with_pushdown_barrier

_BOM_OR_TRAILING_CR = "^\N{BYTE ORDER MARK}|\r(?=\n|\\z)"


def parse_extracts(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse whole files (`file_name`, `body`) into one row per data line.

    Rows contain `file_name`, the `schema` columns, the raw `line` and a rejection reason in `flaw`
    (null for valid lines). Missing columns and empty fields are null; extra columns and empty lines
    are ignored.
    """
    lines = F.array_remove(
        F.split(F.regexp_replace("body", _BOM_OR_TRAILING_CR, ""), "\n"), ""
    )
    data_lines = (
        files.select("file_name", lines.alias("lines"))
        .withColumn("layout", _parse_header(F.get("lines", 0), schema))
        .withColumn("line", F.expr("explode(slice(lines, 2, size(lines)))"))
    )
    return _parse_lines(data_lines, schema)


def read_extracts(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files and parse them like `parse_extracts`, splitting large files across tasks."""
    first_blocks = spark.read.text(list(paths)).filter("_metadata.file_block_start = 0")
    headers = (
        first_blocks.filter("value != ''")
        .selectExpr(
            "_metadata.file_path", "value", "monotonically_increasing_id() AS number"
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "number").alias("header"))
        .select("file_path", _parse_header(F.col("header"), schema).alias("layout"))
    )
    # With a dummy delimiter and quoting off, the CSV reader returns whole lines and skips headers.
    lines = spark.read.csv(
        list(paths), "line string", sep="\0\0", quote="", header=True
    )
    data_lines = lines.select("_metadata.file_path", "_metadata.file_name", "line")
    return _parse_lines(
        data_lines.join(materialize_for_join(headers), "file_path"), schema
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows that parsed successfully."""
    return parsed_df.filter("flaw IS NULL").drop("line", "flaw")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return malformed lines with their file name and first parse error."""
    return parsed_df.filter("flaw IS NOT NULL").select("file_name", "line", "flaw")


def _parse_header(header: Column, schema: StructType) -> Column:
    """Return the header's field count and the index of each schema column (-1 if missing)."""
    header_names = csv_fields(header)
    indices = F.transform(
        text_array(schema.names), lambda name: F.array_position(header_names, name) - 1
    )
    return F.struct(
        F.size(header_names).alias("width"), indices.cast("array<int>").alias("places")
    )


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    raw_df = lines.withColumn("fields", csv_fields("line")).selectExpr(
        "file_name",
        "line",
        "size(fields) = layout.width AS is_whole",
        *[
            f"get(fields, layout.places[{i}]) AS {name}_text"
            for i, name in enumerate(schema.names)
        ],
    )
    typed_df = raw_df.withColumns(
        {
            column.name: parse_as(f"{column.name}_text", column.dataType)
            for column in schema
        }
    )
    parse_error = F.when(~F.col("is_whole"), "wrong field count")
    for name in schema.names:
        parse_error = parse_error.when(
            F.expr(f"{name} IS NULL AND {name}_text != ''"), f"bad {name}"
        )
    return with_pushdown_barrier(
        typed_df.select("file_name", *schema.names, "line", parse_error.alias("flaw"))
    )
