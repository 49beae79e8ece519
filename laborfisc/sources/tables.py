"""Readers for the source tables, each a file or folder under one source folder.

A table is named `<name>.parquet`, falling back to `.orc`, `.json` (JSON Lines) or `.csv`. The
`cube_files` table may instead be a folder of that name containing the downloaded JSON files.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from laborfisc.errors import MissingInputError
from laborfisc.sources.files import Files
from laborfisc.sources.formats import FOREIGN_CSV, JSON_LINES, ORC, PARQUET, Format
from laborfisc.sources.schemas import SOURCES

Reader = DataFrameReader | DataStreamReader

_FORMATS = (PARQUET, ORC, JSON_LINES, FOREIGN_CSV)


def locate_source(
    spark: SparkSession, source_dir: str, name: str
) -> tuple[str, Format]:
    """Return the path and format of a source table."""
    fs = Files(spark, source_dir)
    for file_format in _FORMATS:
        path = f"{source_dir}/{name}.{file_format.name}"
        if fs.exists(path):
            return path, file_format
    raise MissingInputError(f"The source table '{name}' was not found in {source_dir}")


def read_source(
    spark: SparkSession, source_dir: str, name: str, required: bool = True
) -> DataFrame:
    """Read a source with its declared schema. A missing optional source reads as empty."""
    try:
        return _load(spark, spark.read, source_dir, name)
    except MissingInputError:
        if required:
            raise
        return PARQUET.read(spark, [], SOURCES[name])


def read_source_as_stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source with the schema inferred from its files, for inspection."""
    path, file_format = locate_source(spark, source_dir, name)
    return spark.read.load(path, file_format.name, **file_format.read_options)


def stream_source(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source as a file stream with its declared schema."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load(spark, reader, source_dir, name)


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return `df`, or raise if it is empty, so that an empty result never overwrites a table."""
    if df.isEmpty():
        raise MissingInputError(f"There is no {description}")
    return df


def _load(spark: SparkSession, reader: Reader, source_dir: str, name: str) -> DataFrame:
    fs = Files(spark, source_dir)
    if name == "cube_files" and fs.is_folder(f"{source_dir}/{name}"):
        return _read_downloads(reader, f"{source_dir}/{name}")
    path, file_format = locate_source(spark, source_dir, name)
    if isinstance(reader, DataStreamReader) and not fs.is_folder(path):
        # File streams require a folder or a glob, so match a single file with a glob.
        path = f"{source_dir}/{{{name}}}.{file_format.name}"

    schema = SOURCES[name]
    if file_format is not FOREIGN_CSV:
        return reader.load(path, file_format.name, schema, **file_format.read_options)
    # Spark applies a CSV schema by position, so read columns as strings and select them by name.
    csv_schema = read_source_as_stored(spark, source_dir, name).schema
    raw_df = reader.load(path, file_format.name, csv_schema, **file_format.read_options)
    missing = {
        column: F.lit(None) for column in schema.names if column not in csv_schema.names
    }
    typed_columns = [F.col(field.name).cast(field.dataType) for field in schema]
    return raw_df.withColumns(missing).select(*typed_columns)


def _read_downloads(reader: Reader, folder: str) -> DataFrame:
    """Read JSON files recursively, one row per file. `file_id` increases with download time."""
    df = reader.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return df.selectExpr(
        "shiftleft(unix_seconds(_metadata.file_modification_time), 31)"
        " + (hash(_metadata.file_path) & 2147483647) AS file_id",
        "_metadata.file_name AS file_name",
        "value AS body",
    )
