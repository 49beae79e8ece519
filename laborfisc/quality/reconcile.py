"""Reconciliation checks between sources that report the same metric."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.functions import all_not_null
from laborfisc.functions.arithmetic import exact_mean, percent_above
from laborfisc.functions.labels import decode
from laborfisc.functions.text import is_digits, parse_number
from laborfisc.labour.flows import compute_stock_and_flow
from laborfisc.labour.measures import WAGE_COL


def reconcile(
    computed: DataFrame,
    published: DataFrame,
    join_keys: Sequence[str],
    tolerance_pct: float,
) -> DataFrame:
    """Compare the `computed` and `published` columns by join key and assign each row a status."""
    status = (
        F.when(F.isnull("published"), "only_computed")
        .when(F.isnull("computed"), "only_published")
        .when(F.abs("diff_pct") <= tolerance_pct, "ok")
        .otherwise("differs")
    )
    return (
        computed.join(published, list(join_keys), "full")
        .withColumn("diff_pct", percent_above("computed", "published"))
        .select(*join_keys, "computed", "published", "diff_pct", status.alias("status"))
    )


def compare_wages_with_survey(
    links: DataFrame,
    earnings_cells: DataFrame,
    state_directory: DataFrame,
    tolerance_pct: float = 10,
) -> DataFrame:
    """Compare mean wages from employment links with usual earnings from the household survey."""
    join_keys = ["sigla_uf", "ano", "sexo"]
    grouped_links = links.filter(all_not_null(*join_keys, WAGE_COL)).groupBy(*join_keys)
    year = F.when(is_digits("periodo", 6), F.substring("periodo", 1, 4).try_cast("int"))
    survey_means = (
        earnings_cells.filter(F.col("variavel") == codes.USUAL_EARNINGS_VARIABLE)
        .select(
            "uf_cod",
            year.alias("ano"),
            decode("sexo_cod", codes.CUBE_SEXES).alias("sexo"),
            parse_number("v").alias("valor"),
        )
        .dropna()
        .groupBy("uf_cod", "ano", "sexo")
        .agg(F.avg("valor").alias("published"))
    )
    state_lookup = state_directory.selectExpr(
        "id_uf AS uf_cod", "sigla AS sigla_uf"
    ).distinct()
    return reconcile(
        grouped_links.agg(exact_mean(WAGE_COL).alias("computed")),
        survey_means.join(state_lookup, "uf_cod"),
        join_keys,
        tolerance_pct,
    )


def compare_stock_with_flow(
    links: DataFrame, movements: DataFrame, tolerance_pct: float = 5
) -> DataFrame:
    """Compare each state's year-over-year change in active links with hires minus separations."""
    prior_year_window = (
        Window.partitionBy("sigla_uf").orderBy("ano").rangeBetween(-1, -1)
    )
    within_tolerance = (
        F.abs("residual") * 100 <= F.col("estoque_anterior") * tolerance_pct
    )
    return (
        compute_stock_and_flow(links, movements, ["sigla_uf"])
        .select(
            "sigla_uf",
            "ano",
            F.max("estoque").over(prior_year_window).alias("estoque_anterior"),
            "estoque",
            F.zeroifnull("saldo").alias("saldo"),
        )
        .dropna()
        .withColumn("residual", F.expr("estoque - estoque_anterior - saldo"))
        .withColumn("within_tolerance", within_tolerance)
    )
