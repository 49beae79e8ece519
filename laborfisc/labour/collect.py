"""The bronze layer: the subset of each source that a study needs, ingested once and stored raw."""

import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.cubes.catalog import describe_cubes
from laborfisc.functions.labels import text_array
from laborfisc.functions.periods import list_quarters
from laborfisc.labour.silver import active
from laborfisc.operators.stacking import union_by_name
from laborfisc.sources import cubes, schemas
from laborfisc.sources.formats import EXTRACT_CSV, JSON_LINES
from laborfisc.sources.lake import Lake
from laborfisc.sources.landing import Extract, PartitionedDataset, Part, LoadStatus
from laborfisc.sources.tables import read_source

SURVEY_CUBE_IDS = (
    codes.LABOUR_FORCE_CUBE_ID,
    codes.EARNINGS_CUBE_ID,
    codes.EDUCATION_CUBE_ID,
)


@dataclass(frozen=True)
class Scope:
    """The territories and periods to collect. Defaults to the South region, 2020 to 2025.

    Registers are filtered by `states` and cubes by `state_codes`. The education cube is available
    only by region and year. `rows_per_year` limits the register rows for a trial run.
    `refresh_years` are reloaded even if already ingested, e.g. for a year still receiving data.
    """

    states: Sequence[str] = ("PR", "SC", "RS")
    years: Sequence[int] = range(2020, 2026)
    state_codes: Sequence[str] = ("41", "42", "43")
    quarters: Sequence[int] = list_quarters(range(2020, 2026))
    region_codes: Sequence[str] = ("4",)
    education_years: Sequence[int] = range(2020, 2025)
    rows_per_year: int | None = None
    refresh_years: Sequence[int] = ()

    def layers_in(self, lake: Lake) -> Lake:
        """Return the target lake. Trial runs use a separate root to avoid overwriting real tables."""
        if self.rows_per_year is None:
            return lake
        return Lake(lake.spark, f"{lake.root}/trial-{self.rows_per_year}")


class BronzeCollector(ABC):
    """Base class for bronze ingestion: defines a source's target, partitions and row filter."""

    landing: PartitionedDataset
    parts: Sequence[Part]
    refresh: Sequence[Part] = ()

    @abstractmethod
    def extract(self, source_dir: str) -> Extract:
        """Read the source and return a function that selects the rows of the given partitions."""

    def collect(self, source_dir: str) -> dict[Part, LoadStatus]:
        """Ingest partitions that are missing or marked for refresh and return the load statuses."""
        return self.landing.land(self.parts, self.extract(source_dir), self.refresh)

    def read(self) -> DataFrame:
        """Read the ingested partitions that are in scope."""
        return self.landing.read(self.parts)


class RegisterCollector(BronzeCollector):
    """Ingests hires and separations ('movements') or active employment links ('links').

    Data is stored as CSV, partitioned by year. Each combination of states and trial size has its
    own directory, so a year ingested for a narrower scope is never mistaken for a complete year.
    """

    def __init__(self, lake: Lake, source: str, scope: Scope = Scope()):
        self.source = source
        self.scope = scope
        self.parts = scope.years
        self.refresh = scope.refresh_years
        path = f"{scope.layers_in(lake).root}/bronze/{source}/{_format_path_label(scope.states)}"
        self.landing = PartitionedDataset(
            lake.spark, path, EXTRACT_CSV, schemas.EXTRACTS[source], by="ano"
        )

    def extract(self, source_dir: str) -> Extract:
        df = read_source(self.landing.spark, source_dir, self.source)
        df = df.filter(F.col("sigla_uf").isin(*self.scope.states))
        if self.source == "links":
            df = active(df)
        row_limit = self.scope.rows_per_year
        if row_limit is None:
            return lambda years: df.filter(F.col("ano").isin(*years))
        return lambda years: union_by_name(
            df.filter(F.col("ano") == year).limit(row_limit) for year in years
        )


class SurveyCubeCollector(BronzeCollector):
    """Ingests the household survey's labour-force, earnings and education cubes as JSON by cube."""

    parts = SURVEY_CUBE_IDS

    def __init__(self, lake: Lake, scope: Scope = Scope()):
        self.scope = scope
        scope_label = _format_path_label(
            [*scope.quarters, *scope.region_codes, *scope.education_years]
        )
        folder = f"{_format_path_label(scope.state_codes)}-{zlib.crc32(scope_label.encode()):08x}"
        self.landing = _create_cube_landing(lake, f"survey/{folder}")

    def extract(self, source_dir: str) -> Extract:
        files = read_source(self.landing.spark, source_dir, "cube_files")
        return lambda cube_ids: filter_survey_pages(
            cubes.survey_pages(files, *cube_ids), self.scope
        )


class CensusCubeCollector(BronzeCollector):
    """Ingests the census occupation, industry and earnings cubes as JSON by cube."""

    parts = codes.CENSUS_CUBE_IDS

    def __init__(self, lake: Lake, scope: Scope = Scope()):
        self.scope = scope
        self.landing = _create_cube_landing(
            lake, f"census/{_format_path_label(scope.state_codes)}"
        )

    def extract(self, source_dir: str) -> Extract:
        files = read_source(self.landing.spark, source_dir, "cube_files")
        metadata = read_source(self.landing.spark, source_dir, "cube_metadata")
        return lambda cube_ids: filter_census_files(
            files, metadata, cube_ids, self.scope.state_codes
        )


def filter_survey_pages(pages: DataFrame, scope: Scope) -> DataFrame:
    """Filter survey pages to men and women in the scope's territories and periods."""
    is_regional = F.col("tabela_id") == codes.EDUCATION_CUBE_ID

    def select_by_cube(regional_values: Iterable, state_values: Iterable) -> Column:
        return F.when(is_regional, _to_string_array(regional_values)).otherwise(
            _to_string_array(state_values)
        )

    return cubes.slice_pages(
        pages,
        nivel=F.when(is_regional, f"n{codes.REGION_LEVEL}").otherwise(
            f"n{codes.STATE_LEVEL}"
        ),
        territories=select_by_cube(scope.region_codes, scope.state_codes),
        periods=select_by_cube(scope.education_years, scope.quarters),
        by_sex=F.lit(True),
    )


def filter_census_files(
    files: DataFrame,
    metadata: DataFrame,
    cube_ids: Sequence[str],
    state_codes: Sequence[str],
) -> DataFrame:
    """Filter census files to the census year, and by state and sex where the metadata allows."""
    catalog = describe_cubes(
        metadata.filter(F.col("tabela_id").isin(*cube_ids))
    ).filter("readable")
    by_sex = F.array_contains("classification_ids", codes.SEX_CLASSIFICATION)
    # Safe to broadcast: one small row per requested cube.
    slice_options = F.broadcast(
        catalog.select("tabela_id", "nivel", by_sex.alias("by_sex"))
    )
    pages = cubes.parse_pages(cubes.filter_files_by_name(files, cubes.CENSUS, cube_ids))
    return cubes.slice_pages(
        pages.join(slice_options, "tabela_id"),
        nivel=F.col("nivel"),
        territories=_to_string_array(state_codes),
        periods=_to_string_array([codes.CENSUS_YEAR]),
        by_sex=F.col("by_sex"),
    )


def load_report(
    register: RegisterCollector, statuses: dict[Part, LoadStatus]
) -> DataFrame:
    """Return the status and current stored row count for each year of a load."""
    status_structs = [
        F.struct(F.lit(year).alias("ano"), F.lit(status.value).alias("status"))
        for year, status in statuses.items()
    ]
    stored_counts = register.read().groupBy("ano").count()
    return (
        register.landing.spark.tvf.inline(F.array(*status_structs))
        .join(stored_counts, "ano", "left")
        .select(
            F.lit(register.source).alias("source"),
            "ano",
            "status",
            F.zeroifnull("count").alias("n_rows"),
        )
    )


def _create_cube_landing(lake: Lake, name: str) -> PartitionedDataset:
    path = f"{lake.root}/bronze/{name}"
    return PartitionedDataset(
        lake.spark, path, JSON_LINES, cubes.PAGE_SCHEMA, by="tabela_id"
    )


def _format_path_label(values: Iterable) -> str:
    return "_".join(sorted(set(map(str, values))))


def _to_string_array(values: Iterable) -> Column:
    return text_array(map(str, values))
