"""File formats for the data layers, with read and write options for lossless round trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Format:
    """A Spark data source and its options."""

    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write the DataFrame to `path`, which must not already exist."""
        df.write.save(
            path, self.name, partitionBy=list(partition_by), **self.write_options
        )

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        schema: StructType,
        **options: object,
    ) -> DataFrame:
        """Read with an explicit schema, keeping its column order even for partition columns."""
        df = spark.read.load(paths, self.name, schema, **self.read_options, **options)
        return df if df.columns == schema.names else df.select(*schema.names)


_CSV_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

# Values may contain newlines and multiline CSV is not splittable, so cap the records per file.
_CSV_WRITE = _CSV_DIALECT | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 2_000_000,
}
_CSV_READ = _CSV_DIALECT | {"multiLine": True, "mode": "FAILFAST"}

PARQUET = Format("parquet", {"compression": "zstd"})
ORC = Format("orc")
JSON_LINES = Format("json", read_options={"mode": "FAILFAST"})

# Extracts read empty strings as null. In reports, only an unquoted empty field is null.
EXTRACT_CSV = Format("csv", _CSV_WRITE, _CSV_READ)
REPORT_CSV = Format("csv", _CSV_WRITE, _CSV_READ | {"nullValue": "\0"})

# External CSV files may be large, so they are split on newlines. All must have the same header.
FOREIGN_CSV = Format(
    "csv",
    read_options={
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
)
