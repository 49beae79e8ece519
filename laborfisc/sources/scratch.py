"""Scratch space on storage shared by the whole cluster."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from laborfisc.errors import JobError


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`. The session's settings stay as they are.

    Only a single-process session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise JobError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = _process_temp_dir()
    return f"{base_dir.rstrip('/')}/laborfisc/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = path or scratch_dir(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="laborfisc-")
