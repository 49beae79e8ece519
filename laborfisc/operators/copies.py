"""Exact deduplication of rows that consist mostly of short codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_row_keys(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all columns, treating nulls as equal, and return the `key` column.

    Partial aggregation removes duplicates before the shuffle, so heavily repeated rows are cheap.
    The remaining rows are shuffled at 8 bytes per integer and at least 16 per string. To reduce
    shuffle size, those columns are packed losslessly into one comma-separated string.

    Other types are not packed: monetary amounts are no smaller as strings, and equal doubles may
    have different string representations.
    """
    dtypes = dict(df.drop(key).dtypes)
    code_cols = [name for name, dtype in dtypes.items() if dtype in ("int", "string")]
    other_cols = [name for name in dtypes if name not in code_cols]
    packed = F.concat_ws(
        ",", *[_encode_field(F.col(name), dtypes[name]) for name in code_cols]
    )
    return df.select(key, packed.alias("_line"), *other_cols).distinct().select(key)


def _encode_field(value: Column, dtype: str) -> Column:
    """Cast to string, URL-escaping commas and percent signs so that only null encodes as "%"."""
    if dtype == "string":
        value = F.replace(value, F.lit("%"), F.lit("%25"))
        value = F.replace(value, F.lit(","), F.lit("%2C"))
    return F.coalesce(value.cast("string"), F.lit("%"))
