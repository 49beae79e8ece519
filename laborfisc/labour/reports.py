"""Chart-ready summaries of the gold tables.

Means are unweighted: every state and year contributes equally, regardless of its size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborfisc.codes import FEMALE
from laborfisc.functions import all_not_null
from laborfisc.functions.arithmetic import rounded_mean
from laborfisc.functions.labels import state_name
from laborfisc.functions.periods import quarter_label
from laborfisc.operators.ranking import with_position, top_n
from laborfisc.operators.regression import fit_line


def largest_wage_gaps(state_gaps: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` state-quarters by wage gap."""
    return top_n(state_gaps, limit, F.desc("gap_pct"), "uf_cod", "periodo", "uf_nome")


def build_wage_gap_trend(state_gaps: DataFrame) -> DataFrame:
    """Build each state's quarterly wage gap time series, with readable state and quarter labels."""
    quarterly_gaps = state_gaps.groupBy("uf_cod", "periodo").agg(
        F.avg("gap_pct").alias("gap_pct")
    )
    return quarterly_gaps.select(
        state_name("uf_cod").alias("uf"),
        "periodo",
        quarter_label("periodo").alias("periodo_label"),
        "gap_pct",
        F.row_number()
        .over(Window.partitionBy("uf_cod").orderBy("periodo"))
        .alias("position"),
    )


def annual_job_balance(flows: DataFrame) -> DataFrame:
    """Sum net jobs by year, state and sex. The year is cast to string for use as a category."""
    annual_balances = flows.groupBy("ano", "sigla_uf", "sexo").agg(
        F.sum("saldo").alias("saldo")
    )
    return annual_balances.withColumn("ano", F.col("ano").cast("string"))


def summarize_education_gaps(education_gaps: DataFrame) -> DataFrame:
    """Average male and female wages and the gap per education level across states and years."""
    return (
        education_gaps.filter(all_not_null("escolaridade"))
        .groupBy("ordem", "escolaridade")
        .agg(*_rounded_means("salario_masculino", "salario_feminino", "gap_pct"))
    )


def summarize_women_by_sector(sector_gaps: DataFrame) -> DataFrame:
    """Average the female share, female wage and wage gap per sector; rank by share and by gap."""
    sectors = (
        sector_gaps.filter(F.col("sexo") == FEMALE)
        .groupBy("setor")
        .agg(*_rounded_means("share_pct", "gap_pct", "salario_medio"))
    )
    return sectors.withColumns(
        {
            "share_position": F.row_number().over(Window.orderBy("share_pct", "setor")),
            "gap_position": F.row_number().over(
                Window.orderBy(F.desc("gap_pct"), "setor")
            ),
        }
    )


def rank_sectors_by_wage_gap(sector_summary: DataFrame) -> DataFrame:
    """Rank sectors by descending wage gap, excluding null gaps."""
    sectors = sector_summary.select("setor", "gap_pct", "share_pct", "salario_medio")
    return with_position(
        sectors.filter(all_not_null("gap_pct")), F.desc("gap_pct"), "setor"
    )


def fit_share_gap_regression(sector_summary: DataFrame) -> DataFrame:
    """Fit a linear regression of sector wage gap on female employment share."""
    return fit_line(sector_summary, x="share_pct", y="gap_pct")


def _rounded_means(*col_names: str) -> list[Column]:
    return [rounded_mean(col_name).alias(col_name) for col_name in col_names]
