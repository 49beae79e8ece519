"""Readers that normalize the records of a source directory on the fly.

Spark prunes the columns that an analysis does not use, so these cost no more than a direct read.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborfisc.errors import MissingInputError
from laborfisc.labour.silver import active, normalize_links, normalize_movements
from laborfisc.sources.cubes import page_cells, survey_pages
from laborfisc.sources.extracts import parse_extracts, read_extracts
from laborfisc.sources.files import Files
from laborfisc.sources.schemas import EXTRACTS
from laborfisc.sources.tables import read_source, require_rows

# File name patterns for each register's ingested CSV extracts.
EXTRACT_FILE_PATTERNS = {"movements": r"caged_[0-9].*\.csv", "links": r"rais_.*\.csv"}


def active_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and normalize all employment links active at year end."""
    return normalize_links(active(read_source(spark, source_dir, "links")))


def movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and normalize all hires and separations."""
    return normalize_movements(read_source(spark, source_dir, "movements"))


def read_survey_cells(
    spark: SparkSession, source_dir: str, cube_id: str, required: bool = True
) -> DataFrame:
    """Read the raw cells of one household survey cube across all its downloads."""
    return page_cells(
        survey_pages(read_source(spark, source_dir, "cube_files", required), cube_id)
    )


def read_extract_lines(
    spark: SparkSession, source_dir: str, register: str, csv_dir: str | None = None
) -> DataFrame:
    """Read and parse a register's CSV extracts from `csv_dir` if given, or from `bronze_files`."""
    pattern = EXTRACT_FILE_PATTERNS[register]
    input_description = f"CSV file with a name like {pattern}"
    if csv_dir is None:
        files = read_source(spark, source_dir, "bronze_files")
        matching_files = files.filter(F.col("file_name").rlike(rf"^{pattern}\z"))
        return parse_extracts(
            require_rows(matching_files, input_description), EXTRACTS[register]
        )
    file_names = list(
        filter(re.compile(pattern).fullmatch, Files(spark, csv_dir).names_in(csv_dir))
    )
    if not file_names:
        raise MissingInputError(f"There is no {input_description} in {csv_dir}")
    return read_extracts(
        spark, [f"{csv_dir}/{name}" for name in file_names], EXTRACTS[register]
    )
