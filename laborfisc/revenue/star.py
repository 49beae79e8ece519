"""Revenue star schema: one fact row per return and tax, with time, location and tax dimensions."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborfisc.codes import TAXES
from laborfisc.errors import IntegrityError
from laborfisc.functions.labels import tax_description, text_array
from laborfisc.functions.periods import date_key
from laborfisc.operators.joins import broadcast_if_small, join_null_safe
from laborfisc.operators.stacking import union_with_label
from laborfisc.revenue.locations import build_initial_versions
from laborfisc.revenue.staging import YEARS, with_states
from laborfisc.sources.catalog import publish_bundle
from laborfisc.sources.lake import Lake
from laborfisc.sources.scratch import materialize

DIMENSION_KEYS = {
    "dim_tempo": "sk_tempo",
    "dim_localidade": "sk_localidade",
    "dim_tributo": "sk_tributo",
}

FACT = "fato_arrecadacao"

# Partition the fact table by month so that filters on the joined time dimension prune partitions.
_PARTITIONS = {FACT: ["sk_tempo"]}


class Star(NamedTuple):
    """The four star schema tables. Field names match the SQL table names."""

    dim_tempo: DataFrame
    dim_localidade: DataFrame
    dim_tributo: DataFrame
    fato_arrecadacao: DataFrame

    def for_joins(self) -> "Star":
        """Return a copy with broadcast hints on the dimensions to avoid shuffling the fact table.

        The time and tax dimensions are bounded in size; locations are broadcast only if small.
        """
        return self._replace(
            dim_tempo=F.broadcast(self.dim_tempo),
            dim_localidade=broadcast_if_small(self.dim_localidade),
            dim_tributo=F.broadcast(self.dim_tributo),
        )


def time_dimension(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build the time dimension with one row per day, keyed by YYYYMMDD."""
    dates = spark.tvf.explode(F.sequence(F.lit(start_date), F.lit(end_date))).toDF(
        "data"
    )
    year = F.year("data")
    month = F.month("data")
    day = F.day("data")
    return dates.select(
        date_key(year, month, day).alias("sk_tempo"),
        "data",
        F.col("data").alias("bk_data"),
        year.alias("ano"),
        month.alias("mes"),
        day.alias("dia"),
        F.quarter("data").alias("trimestre"),
        F.date_format("data", "MMMM").alias("nome_mes"),
    )


def tax_dimension(spark: SparkSession) -> DataFrame:
    """Build the tax dimension with one row per tax, keyed by its 1-based position in `TAXES`."""
    return spark.tvf.posexplode(text_array(TAXES)).select(
        (F.col("pos") + 1).alias("sk_tributo"),
        F.col("col").alias("bk_tributo"),
        tax_description("col").alias("descricao"),
    )


def location_dimension(
    returns: DataFrame, state_directory: DataFrame | None, years: Sequence[int] = YEARS
) -> DataFrame:
    """Build one current dimension record per state in `returns`, including null and unknown states.

    Staged returns already include the state name and region, so `state_directory` can be None.
    """
    if state_directory is None:
        distinct_states = returns.select("sigla_uf", "nome_uf", "regiao").distinct()
    else:
        distinct_states = with_states(
            returns.select("sigla_uf").distinct(), state_directory
        )
    return build_initial_versions(distinct_states, valid_from=date(min(years), 1, 1))


def fact_table(
    returns: DataFrame, locations: DataFrame, by_month: bool = False
) -> DataFrame:
    """Unpivot each return into nine fact rows dated the first of the month, keeping null amounts.

    The location lookup runs before the unpivot, once per return. `by_month` also rebalances by
    month at that point to avoid small files when the fact table is written.
    """
    location_keys = broadcast_if_small(locations).select("sigla_uf", "sk_localidade")
    keyed_df = join_null_safe(returns, location_keys, ["sigla_uf"])
    keyed_df = keyed_df.withColumn("sk_tempo", date_key("ano", "mes", F.lit(1)))
    if by_month:
        keyed_df = keyed_df.hint("rebalance", "sk_tempo")
    stack_args = ", ".join(f"{key}, {tax}" for key, tax in enumerate(TAXES, 1))
    unpivot_expr = f"stack({len(TAXES)}, {stack_args}) AS (sk_tributo, valor)"
    return keyed_df.selectExpr("sk_tempo", "sk_localidade", unpivot_expr)


def build(
    returns: DataFrame,
    locations: DataFrame,
    years: Sequence[int] = YEARS,
    by_month: bool = False,
) -> Star:
    """Build the star schema from returns and locations. Dates cover `years` plus one more year."""
    spark = returns.sparkSession
    time_dim = time_dimension(
        spark, date(min(years), 1, 1), date(max(years) + 1, 12, 31)
    )
    locations = materialize(locations)
    return Star(
        time_dim,
        locations,
        tax_dimension(spark),
        fact_table(returns, locations, by_month),
    )


def store(star: Star, lake: Lake, **metadata: Any) -> Star:
    """Replace all four tables atomically so that facts and dimensions come from the same run."""
    return Star(
        **lake.bundle("warehouse").replace(star._asdict(), _PARTITIONS, **metadata)
    )


def load(lake: Lake) -> Star:
    """Load the star schema from the lake."""
    return Star(**lake.bundle("warehouse").read())


def sanitize(facts: DataFrame, loaded_at: datetime, origin: str) -> DataFrame:
    """Prepare the fact table for BI tools by filling null amounts with 0 and adding audit columns.

    Analyses still read the original fact table, where a null amount is a missing observation.
    """
    load_time = F.lit(loaded_at.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    return facts.fillna(0, "valor").withColumns(
        {"dt_carga": load_time, "origem_extracao": F.lit(origin)}
    )


def publish(
    star: Star, lake: Lake, namespace: str, loaded_at: datetime, origin: str
) -> Star:
    """Sanitize the fact table and replace all four tables in a catalog namespace."""
    if not star.fato_arrecadacao.filter("sk_tempo IS NULL").isEmpty():
        raise IntegrityError("Some facts have no time key; nothing was published")
    tables = star._replace(
        fato_arrecadacao=sanitize(star.fato_arrecadacao, loaded_at, origin)
    )
    bundle = lake.bundle(f"published/{namespace}")
    return Star(**publish_bundle(bundle, namespace, tables._asdict(), _PARTITIONS))


def denormalize(star: Star) -> DataFrame:
    """Join each fact row to the attributes of its three dimensions."""
    time_dim, location_dim, tax_dim, facts = star.for_joins()
    joined_df = (
        facts.join(time_dim, "sk_tempo")
        .join(location_dim, "sk_localidade")
        .join(tax_dim, "sk_tributo")
    )
    date_cols = ["data", "ano", "mes", "dia", "trimestre", "nome_mes"]
    return joined_df.select(
        *date_cols, "sigla_uf", "nome_uf", "regiao", "bk_tributo", "descricao", "valor"
    )


def monthly_totals(star: Star, years: Sequence[int] | None = None) -> DataFrame:
    """Aggregate facts by month, state and tax, then join the dimensions with `denormalize`."""
    facts = star.fato_arrecadacao
    if years is not None:
        facts = facts.filter(F.expr("sk_tempo DIV 10000").isin(*years))
    grouped = facts.groupBy(*DIMENSION_KEYS.values())
    return denormalize(
        star._replace(fato_arrecadacao=grouped.agg(F.sum("valor").alias("valor")))
    )


def facts_with_state(star: Star, *extra_cols: str) -> DataFrame:
    """Look up each fact row's state by location key, also keeping `extra_cols`."""
    states = broadcast_if_small(star.dim_localidade).select("sk_localidade", "sigla_uf")
    return star.fato_arrecadacao.join(states, "sk_localidade").select(
        "sk_tempo", "sk_localidade", "sigla_uf", "sk_tributo", "valor", *extra_cols
    )


def integrity_report(star: Star) -> DataFrame:
    """Count rows, duplicate and unused keys, null foreign keys and orphan facts per dimension.

    Facts are pre-aggregated by key in a single scan to avoid joining the full fact table.
    """
    key_counts = materialize(
        star.fato_arrecadacao.groupBy(*DIMENSION_KEYS.values()).count()
    )

    def check_dimension(dimension: DataFrame, key: str) -> DataFrame:
        fact_counts = key_counts.groupBy(key).agg(F.sum("count").alias("facts"))
        member_counts = dimension.groupBy(key).agg(F.count("*").alias("members"))
        return fact_counts.join(member_counts, key, "full").selectExpr(
            "zeroifnull(sum(members)) AS n_rows",
            "count_if(members > 1) AS n_repeated_keys",
            "count_if(facts IS NULL) AS n_unused_keys",
            "zeroifnull(sum(facts)) AS n_facts",
            f"zeroifnull(sum(if({key} IS NULL, facts, 0))) AS n_null_keys",
            f"zeroifnull(sum(if({key} IS NOT NULL AND members IS NULL, facts, 0))) AS n_orphans",
        )

    checks = {
        name: check_dimension(getattr(star, name), key)
        for name, key in DIMENSION_KEYS.items()
    }
    return union_with_label("dimension", checks)


def run_sql(
    star: Star, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register the tables as temp views and run `query`, binding parameters to `:name` markers."""
    for name, table in star.for_joins()._asdict().items():
        table.createOrReplaceTempView(name)
    return star.fato_arrecadacao.sparkSession.sql(query, args=dict(parameters or {}))
