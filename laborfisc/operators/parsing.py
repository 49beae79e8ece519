"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the expressions it references. After an
    expensive parse, that would parse every row several times.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
