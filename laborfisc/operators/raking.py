"""Raking (iterative proportional fitting) to reweight a population to target marginal totals."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


def rake(
    cells_df: DataFrame,
    by: Sequence[str],
    margins: Sequence[str],
    count_col: str,
    target_count_col: str,
    n_iterations: int,
) -> DataFrame:
    """Add a `weight` that adjusts `count_col` towards the marginal totals of `target_count_col`.

    `cells_df` has one row per `by` group and combination of `margins`. Records in a cell share a
    weight, so group size depends on the cardinality of the margins rather than the record count.
    """

    def fit_weights(pdf: pd.DataFrame) -> pd.DataFrame:
        margin_codes = [
            pd.factorize(pdf[margin], use_na_sentinel=False)[0] for margin in margins
        ]
        targets = [np.bincount(codes, pdf[target_count_col]) for codes in margin_codes]
        counts = pdf[count_col].to_numpy()
        weight = np.where(counts > 0, 1.0, 0.0)
        for _ in range(n_iterations):
            for codes, target in zip(margin_codes, targets):
                totals = np.bincount(codes, weight * counts)
                adjustment = np.divide(
                    target, totals, out=np.zeros_like(target), where=totals > 0
                )
                weight *= adjustment[codes]
        return pdf.assign(weight=weight)

    schema = StructType([*cells_df.schema, StructField("weight", DoubleType())])
    return cells_df.groupBy(*by).applyInPandas(fit_weights, schema)
