"""Coverage checks for expected periods, by source and state."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc.functions.labels import text_array
from laborfisc.operators.stacking import union_by_name


class CoverageExpectation(NamedTuple):
    """The periods that a source is expected to cover.

    `rows` has the columns `state` and `periodo`; `state_key` is the column in the state lookup
    table that `state` joins to.
    """

    source: str
    rows: DataFrame
    periods: Sequence[int]
    state_key: str = "sigla"


def period_coverage(
    states_df: DataFrame, expectations: Sequence[CoverageExpectation]
) -> DataFrame:
    """Return a row count and `missing` flag for each source, listed state and expected period."""
    expectation_structs = [
        F.struct(
            F.lit(expectation.source).alias("source"),
            F.col(expectation.state_key).alias("state"),
            text_array(expectation.periods).cast("array<int>").alias("periods"),
        )
        for expectation in expectations
    ]
    expected_df = (
        states_df.select("sigla", "id_uf")
        .distinct()
        .select("sigla", F.inline(F.array(*expectation_structs)))
        .selectExpr(
            "source", "sigla AS sigla_uf", "state", "explode(periods) AS periodo"
        )
    )
    join_keys = ["source", "state", "periodo"]
    actual_df = union_by_name(
        item.rows.withColumn("source", F.lit(item.source)) for item in expectations
    )
    return expected_df.join(
        actual_df.groupBy(*join_keys).count(), join_keys, "left"
    ).selectExpr(
        "source",
        "sigla_uf",
        "periodo",
        "zeroifnull(count) AS n_rows",
        "count IS NULL AS missing",
    )
