"""Builders for small test corpora. All texts are synthetic, including deliberate edge cases."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import table

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    *(
        "id",
        "size",
        "score",
        "rank",
        "kept",
        "spans",
        "plan",
        "found",
        "measured",
        "piece",
    ),
    *(
        "offset",
        "chunk",
        "digest",
        "weight",
        "target",
        "first",
        "payload",
        "vector",
        "utf8",
        "n",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "12345 !!!",
    "ÀÉ Straße İ 漢字 🙂 a\N{NO-BREAK SPACE}b c\x1cd e\x00f\x85g",
    "x" * 5000,
    "again " * 60,
]


def random_text(
    seed: object, n_words: int, vocabulary: int = 5000, letters: str = "aeinrst"
) -> str:
    rng = random.Random(str(seed))
    digit_map = str.maketrans("0123456789", (letters * 10)[:10])
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_map) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], [f"new{rng.randrange(3)}"], [words[i], "more"]]
        )
    return " ".join(words)


def documents(spark: SparkSession, texts: list, lang: str | None = "en") -> DataFrame:
    """Build a documents DataFrame with ids from 0, cycling through three sources, one null."""
    rows = [
        (
            doc_id,
            text,
            lang,
            ("a", "b", None)[doc_id % 3],
            None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, COLUMNS, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with those used by the operators."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def sql_rows(sql: str, source_dir: str, name: str) -> list[tuple]:
    """Run a DuckDB query against one source table and return the rows."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        return connection.sql(sql).fetchall()
