"""The location dimension, maintained as a Type 2 slowly changing dimension (SCD)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborfisc.functions.arithmetic import money_total
from laborfisc.functions.periods import month_start
from laborfisc.operators.joins import join_null_safe
from laborfisc.operators.merge import upsert

INITIAL_VALID_FROM = date(2016, 1, 1)
OPEN_VALID_TO = date(9999, 12, 31)

_TRACKED_COLUMNS = ("nome_uf", "regiao")


def build_initial_versions(
    states: DataFrame, valid_from: date = INITIAL_VALID_FROM
) -> DataFrame:
    """Create one current version per row of `states`, with surrogate keys in `sigla_uf` order."""
    return states.select(
        "sigla_uf",
        *_TRACKED_COLUMNS,
        F.row_number().over(Window.orderBy("sigla_uf")).alias("sk_localidade"),
        F.lit(valid_from).alias("data_inicio"),
        F.lit(OPEN_VALID_TO).alias("data_fim"),
        F.lit(1).alias("is_current"),
    )


def with_new_states(dimension: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append `build_initial_versions` rows for new states, assigning unused surrogate keys."""
    new_states = join_null_safe(
        candidates.drop("sk_localidade"), dimension, ["sigla_uf"], "left_anti"
    )
    return _assign_surrogate_keys(
        dimension.unionByName(new_states, allowMissingColumns=True)
    )


def combine_snapshots(
    states: DataFrame, snapshots: DataFrame, start_date: date = INITIAL_VALID_FROM
) -> DataFrame:
    """Union the state directory, dated `start_date`, with later snapshots and deduplicate."""
    later_snapshots = snapshots.filter(F.col("data_snapshot") > start_date).selectExpr(
        "sigla AS sigla_uf", "nome AS nome_uf", "regiao", "data_snapshot AS data_inicio"
    )
    return (
        states.withColumn("data_inicio", F.lit(start_date))
        .unionByName(later_snapshots)
        .distinct()
    )


def build_scd2_history(
    snapshots: DataFrame, existing_history: DataFrame | None = None
) -> DataFrame:
    """Build the SCD Type 2 history from all snapshots, regardless of arrival order.

    A snapshot starts a version if its state is new or its name or region changed. Versions in
    `existing_history` keep their surrogate keys, even if a late-arriving snapshot moves their start
    or end date earlier.
    """
    merge_keys = ["sigla_uf", "data_inicio"]
    events = snapshots.withColumn("sk_localidade", F.lit(None).cast("int"))
    if existing_history is not None:
        events = upsert(events, existing_history.select(*events.columns), merge_keys)
    state_window = Window.partitionBy("sigla_uf").orderBy("data_inicio")
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    versions = (
        events.withColumn(
            "opens",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(state_window)),
        )
        .withColumn("version", F.count_if("opens").over(state_window))
        .groupBy("sigla_uf", "version", *_TRACKED_COLUMNS)
        .agg(*[F.min(name).alias(name) for name in ("data_inicio", "sk_localidade")])
        .withColumn("next_start", F.lead("data_inicio").over(state_window))
    )
    return _assign_surrogate_keys(versions).select(
        "sk_localidade",
        "sigla_uf",
        *_TRACKED_COLUMNS,
        "data_inicio",
        F.coalesce(F.date_sub("next_start", 1), F.lit(OPEN_VALID_TO)).alias("data_fim"),
        F.isnull("next_start").cast("int").alias("is_current"),
    )


def revenue_by_version(revenue: DataFrame, history: DataFrame) -> DataFrame:
    """Sum yearly revenue by each state's name and region as of the first day of each month."""
    monthly_totals = revenue.groupBy("ano", "mes", "sigla_uf").agg(
        F.sum("valor").alias("valor")
    )
    versions = history.withColumnRenamed("sigla_uf", "versioned_state")
    is_effective = month_start("ano", "mes").between(
        F.col("data_inicio"), F.col("data_fim")
    )
    return (
        monthly_totals.join(
            versions, F.expr("sigla_uf = versioned_state") & is_effective, "left"
        )
        .groupBy("ano", "sigla_uf", *_TRACKED_COLUMNS)
        .agg(money_total("valor").alias("total"))
    )


def _assign_surrogate_keys(versions: DataFrame) -> DataFrame:
    """Fill in missing surrogate keys sequentially, starting after the current maximum."""
    max_key = F.zeroifnull(F.max("sk_localidade").over(Window.partitionBy()))
    nulls_first_window = Window.orderBy(
        F.isnotnull("sk_localidade"), "data_inicio", "sigla_uf"
    )
    surrogate_key = F.coalesce(
        "sk_localidade", max_key + F.row_number().over(nulls_first_window)
    )
    return versions.withColumn("sk_localidade", surrogate_key)
