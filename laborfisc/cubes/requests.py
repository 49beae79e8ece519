"""Period expansion, validation and coverage for cube slice requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.cubes.catalog import describe_cubes
from laborfisc.functions.arithmetic import sum_or_zero
from laborfisc.functions.periods import expand_periods, quarter_year
from laborfisc.operators.joins import broadcast_if_small, materialize_for_join
from laborfisc.sources.cubes import filter_cube_files, page_cells, parse_pages
from laborfisc.sources.landing import AppendOnlyDataset

_SLICE_KEYS = ["tabela_id", "nivel", "periodo", "everywhere", "territorio"]


def build_request_period_spine(requests: DataFrame) -> DataFrame:
    """Return one row per request and requested period, with its 1-based position in `pos`."""
    periods = F.posexplode(expand_periods("periodos")).alias("index", "periodo")
    return requests.select("request_id", periods).selectExpr(
        "request_id", "index + 1 AS pos", "periodo"
    )


def validate_requests(requests: DataFrame, metadata: DataFrame) -> DataFrame:
    """Validate requests against cube metadata, setting `status` to the first failure or 'ok'."""
    cube_specs = describe_cubes(metadata).filter("readable")
    cube_specs = cube_specs.selectExpr(
        "tabela_id",
        "frequencia <=> 'trimestral' AS quarterly",
        "levels",
        "classification_ids",
    )
    has_valid_level = F.coalesce(
        F.array_contains("levels", F.upper("nivel")), F.lit(False)
    )
    has_valid_periods = (F.size("periods") > 0) & F.forall(
        "periods", lambda period: quarter_year(period).isNotNull() == F.col("quarterly")
    )
    requested_ids = F.regexp_extract_all(
        "classificacoes", F.lit("/c0*([0-9]+)(?=/)"), 1
    )
    status = (
        F.when(F.isnull("quarterly"), "unknown_cube")
        .when(~has_valid_level, "bad_level")
        .when(~has_valid_periods, "bad_period")
        .when(
            F.size(F.array_except(requested_ids, "classification_ids")) > 0,
            "bad_classification",
        )
        .otherwise("ok")
    )
    return (
        requests.join(broadcast_if_small(cube_specs), "tabela_id", "left")
        .withColumn("periods", expand_periods("periodos"))
        .select(*requests.columns, status.alias("status"))
    )


def request_coverage(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Count the downloaded cells matching each request and the requested periods they cover.

    A popular cube has many requests and many cells. To avoid a many-to-many join, cells are
    pre-aggregated by period and territory, so each request slice joins to at most one count.
    """
    n_cells = F.when(F.col("by_sex"), F.col("n_by_sex")).otherwise(F.col("n_all"))
    return (
        _explode_request_slices(requests)
        .join(materialize_for_join(_count_cells_by_slice(files)), _SLICE_KEYS, "left")
        .groupBy("request_id", "n_periods")
        .agg(
            F.count_distinct(F.when(n_cells > 0, F.col("periodo"))).alias(
                "n_periods_found"
            ),
            sum_or_zero(n_cells).alias("n_cells"),
        )
    )


def filter_requested_cells(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return the downloaded cells that match at least one request, without duplicating them.

    Requests are first deduplicated into slices. Regardless of how many requests a cube has, each
    cell joins to at most two slices: one for its own territory and one for all territories.
    """
    any_sex = F.bool_or(~F.col("by_sex").eqNullSafe(True)).alias("any_sex")
    slices = materialize_for_join(
        _explode_request_slices(requests).groupBy(*_SLICE_KEYS).agg(any_sex)
    )
    join_keys = ["tabela_id", "nivel", "periodo"]
    wildcard_slices = slices.filter("everywhere").selectExpr(
        *join_keys, "any_sex AS any_sex_of_all"
    )
    territory_slices = slices.filter("NOT everywhere").drop("everywhere")
    # Null if neither slice matches; otherwise, whether either also requests totals across sexes.
    includes_totals = F.greatest("any_sex_of_all", "any_sex")
    cells = page_cells(parse_pages(filter_cube_files(files)))
    return (
        cells.join(wildcard_slices, join_keys, "left")
        .join(territory_slices, [*join_keys, "territorio"], "left")
        .filter(
            includes_totals
            | (includes_totals.isNotNull() & F.col("sexo_cod").isin(*codes.CUBE_SEXES))
        )
        .select(*cells.columns)
    )


def append_new_cells(bronze: AppendOnlyDataset, cells: DataFrame) -> None:
    """Append cells not yet in bronze, with all fields and page headers, partitioned by cube."""
    existing_keys = bronze.read().select("file_id", F.explode("cells.pos").alias("pos"))
    pages = cells.join(existing_keys, ["file_id", "pos"], "left_anti").groupBy(
        "file_id", "tabela_id"
    )
    sorted_cells = F.array_sort(
        F.collect_list(F.struct("pos", "fields")),
        lambda left, right: left["pos"] - right["pos"],
    )
    bronze.add(
        pages.agg(F.first("header").alias("header"), sorted_cells.alias("cells")),
        "tabela_id",
    )


def _explode_request_slices(requests: DataFrame) -> DataFrame:
    """Explode requests by period and listed territory, keeping at least one row per request."""
    all_territories = F.expr(
        f"territorios <=> 'all' OR nivel <=> 'n{codes.COUNTRY_LEVEL}'"
    )
    territory_list = F.when(all_territories, "").otherwise(F.col("territorios"))
    return (
        requests.withColumn("periods", F.array_distinct(expand_periods("periodos")))
        .select(
            "request_id",
            "tabela_id",
            "nivel",
            "periods",
            F.size("periods").cast("bigint").alias("n_periods"),
            F.col("classificacoes").contains(codes.BOTH_SEXES_SELECTOR).alias("by_sex"),
            all_territories.alias("everywhere"),
            F.explode_outer(F.array_distinct(F.split(territory_list, ","))).alias(
                "territorio"
            ),
        )
        .withColumn("periodo", F.explode_outer(F.col("periods").cast("array<string>")))
    )


def _count_cells_by_slice(files: DataFrame) -> DataFrame:
    """Count cells by cube, level, period and territory, plus an `everywhere` territory rollup."""
    by_sex = F.col("sexo_cod").isin(*codes.CUBE_SEXES)
    return (
        page_cells(parse_pages(filter_cube_files(files)))
        .selectExpr(
            "tabela_id",
            "nivel",
            "periodo",
            "sexo_cod",
            "stack(2, true, '', false, territorio) AS (everywhere, place)",
        )
        .withColumnRenamed("place", "territorio")
        .groupBy(*_SLICE_KEYS)
        .agg(F.count("*").alias("n_all"), F.count_if(by_sex).alias("n_by_sex"))
    )
