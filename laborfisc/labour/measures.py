"""Shared measures for the labour market tables. All of them expect normalized records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborfisc.codes import FEMALE, HIRE, MALE, SEPARATION
from laborfisc.functions import ColumnOrName, as_column, all_not_null
from laborfisc.functions.arithmetic import percent_above, round_half_even

WAGE_COL = "valor_remuneracao_media"
EDUCATION_CODE_COL = "grau_instrucao_apos_2005"


def filter_paid_links(links: DataFrame) -> DataFrame:
    """Keep employment links with a non-null sex and a positive wage."""
    return links.filter(f"sexo IS NOT NULL AND {WAGE_COL} > 0")


def of_men(value: ColumnOrName) -> Column:
    """Return `value` where sex is male, otherwise null."""
    return F.when(F.expr(f"sexo = '{MALE}'"), as_column(value))


def of_women(value: ColumnOrName) -> Column:
    """Return `value` where sex is female, otherwise null."""
    return F.when(F.expr(f"sexo = '{FEMALE}'"), as_column(value))


def headcounts() -> list[Column]:
    """Return the row count aggregates by sex: `n_masculino` and `n_feminino`."""
    return [
        F.expr(f"count_if(sexo = '{sex}') AS n_{sex.lower()}") for sex in (MALE, FEMALE)
    ]


def mean_wages(wage_col: str = WAGE_COL) -> list[Column]:
    """Return the mean aggregates `salario_feminino` and `salario_masculino`, null for a missing sex.

    Monetary sums are expensive to update, so FILTER limits each row to the sum for its own sex.
    """
    mean_exprs = []
    for sex in (FEMALE, MALE):
        filtered_wage_sql = f"({wage_col}) FILTER (WHERE sexo = '{sex}')"
        mean_exprs.append(
            F.expr(
                f"double(sum{filtered_wage_sql}) / count{filtered_wage_sql} AS salario_{sex.lower()}"
            )
        )
    return mean_exprs


def gap_pct() -> Column:
    """Return the male-female wage gap as a percentage of the female mean, to two decimal places."""
    return round_half_even(percent_above("salario_masculino", "salario_feminino"))


def compute_wage_gap(
    df: DataFrame, group_cols: Sequence[str], wage_col: str = WAGE_COL
) -> DataFrame:
    """Compute mean wages by sex and the gap per group, skipping rows with a null key, sex or wage."""
    valid_df = df.filter(all_not_null(*group_cols, "sexo", wage_col))
    return (
        valid_df.groupBy(*group_cols)
        .agg(*mean_wages(wage_col))
        .withColumn("gap_pct", gap_pct())
    )


def hiring_wage() -> Column:
    """Return the monthly wage if the movement is a hire, otherwise null."""
    return F.expr(f"if(saldo_movimentacao = {HIRE}, salario_mensal, NULL)")


def hires_and_separations() -> list[Column]:
    """Return aggregates that count hires (`admissoes`) and separations (`desligamentos`)."""
    return [
        F.expr(f"count_if(saldo_movimentacao = {HIRE}) AS admissoes"),
        F.expr(f"count_if(saldo_movimentacao = {SEPARATION}) AS desligamentos"),
    ]
