"""Single-pass least squares, solved from moments aggregated in Spark."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from laborfisc.functions import all_not_null
from laborfisc.sources.schemas import BIGINT, TEXT, struct

INTERCEPT = "intercept"

_FIT_SCHEMA = struct(
    term=TEXT,
    coefficient=DoubleType(),
    term_mean=DoubleType(),
    n=BIGINT,
    is_unique=BooleanType(),
)
_RANK_TOLERANCE = 1e-12


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a line to the non-null pairs; return one row with `n`, `slope`, `intercept` and `r2`."""
    has_slope = F.min(x) < F.max(x)
    is_y_constant = F.min(y) == F.max(y)
    r2 = F.try_divide(F.regr_sxy(y, x) ** 2, F.regr_sxx(y, x) * F.regr_syy(y, x))
    return df.where(all_not_null(x, y)).agg(
        F.count("*").alias("n"),
        F.when(has_slope, F.regr_slope(y, x)).alias("slope"),
        F.when(has_slope, F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_slope, F.when(is_y_constant, 1.0).otherwise(r2)).alias("r2"),
    )


def least_squares(
    df: DataFrame,
    target: Column,
    terms: Mapping[str, Column],
    baselines: Mapping[str, str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Regress `target` on an intercept, numeric `terms` and categorical columns per `by` group.

    `baselines` maps each categorical column to its reference level; other levels become dummy
    variables named '<column>=<label>'. These columns must have low cardinality, as each model is
    solved from one row of moments per combination of levels. Inputs must not be null.

    Returns one row per model and term with its `coefficient`, the `term_mean`, the model's `n`,
    and whether the solution `is_unique`. It is not unique if a term is collinear with earlier
    terms, such as the year in single-year data; that term's coefficient is set to 0.
    """
    baselines = dict(baselines or {})
    numeric_terms = [INTERCEPT, *terms]
    values = [F.lit(1), *terms.values(), target]
    pairs = list(combinations_with_replacement(range(len(values)), 2))
    numeric_cols = [
        value.cast("double").alias(f"x{i}") for i, value in enumerate(values)
    ]
    moments_df = (
        df.select(*by, *baselines, *numeric_cols)
        .groupBy(*by, *baselines)
        .agg(*[F.expr(f"sum(x{i} * x{j}) AS m{i}_{j}") for i, j in pairs])
        .where("m0_0 > 0")
    )

    def solve_normal_equations(pdf: pd.DataFrame) -> pd.DataFrame:
        dummies = [
            (column, label)
            for column, baseline in baselines.items()
            for label in sorted(set(pdf[column]) - {baseline})
        ]
        n_numeric = len(numeric_terms)
        cross_products = np.empty((len(pdf), n_numeric + 1, n_numeric + 1))
        for i, j in pairs:
            cross_products[:, i, j] = cross_products[:, j, i] = pdf[f"m{i}_{j}"]

        # Each dummy is a constant 0 or 1 within a cell, so its moments are 0 or the intercept's.
        design = np.zeros((len(pdf), n_numeric + len(dummies), n_numeric))
        design[:, :n_numeric] = np.eye(n_numeric)
        for term_idx, (column, label) in enumerate(dummies, n_numeric):
            design[:, term_idx, 0] = pdf[column] == label
        weighted = design @ cross_products[:, :n_numeric]
        gram = (weighted[:, :, :n_numeric] @ design.transpose(0, 2, 1)).sum(axis=0)
        xty = weighted[:, :, n_numeric].sum(axis=0)

        scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
        scaled_gram = gram / np.outer(scale, scale)
        basis: list[int] = []
        for term_idx in range(len(gram)):
            candidate = [*basis, term_idx]
            if (
                np.linalg.eigvalsh(scaled_gram[np.ix_(candidate, candidate)])[0]
                > _RANK_TOLERANCE
            ):
                basis = candidate
        solution = np.zeros(len(gram))
        solution[basis] = np.linalg.solve(
            scaled_gram[np.ix_(basis, basis)], (xty / scale)[basis]
        )
        return pd.DataFrame(
            {
                **{key: pdf[key].iloc[0] for key in by},
                "term": numeric_terms
                + [f"{column}={label}" for column, label in dummies],
                "coefficient": solution / scale,
                "term_mean": gram[0] / gram[0, 0],
                "n": round(gram[0, 0]),
                "is_unique": len(basis) == len(gram),
            }
        )

    schema = StructType([*(moments_df.schema[key] for key in by), *_FIT_SCHEMA])
    return moments_df.groupBy(*by).applyInPandas(solve_normal_equations, schema)
