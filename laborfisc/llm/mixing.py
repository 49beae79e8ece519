"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

A source's target is its weight times a shared water level, capped at `max_epochs` times its size.
The target is met with full epochs over the source plus a seeded sample for the fractional epoch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborfisc.errors import JobError
from laborfisc.llm.frames import unique_column_name
from laborfisc.llm.words import WORD_PATTERN
from laborfisc.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    materialize_for_join,
)
from laborfisc.sources.scratch import materialize

# Sample keys have 63 bits. Each source's cutoff is refined eight bits at a time from size totals
# per key range, so only the documents in one of 65,536 ranges need to be sorted.
_SAMPLE_KEY_BITS = 63
_RANGE_SHIFTS = (55, 47)


def word_count(text: str | Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute each document's copy count for a mix of `budget_share` times the corpus size.

    `weights` has columns `source` and `weight`, and `size` defaults to the word count of `text`.
    Adds `size`, `source_size`, the source's `target`, `copies` and `taken` (size times copies).
    Documents are never split, so a source can miss its target by up to half a document. If every
    source is capped, the mix stays under budget. Sampling depends only on the seed and the ids.

    Null is treated as a regular source, and sources without a positive weight get no copies. Null
    or empty text has size 0. Rows sharing an id, including null, all count and are sampled
    together. Empty input returns an empty result. Other columns are preserved unless an added
    column overwrites them.
    """
    if budget_share < 0 or max_epochs < 1 or max_epochs != int(max_epochs):
        raise JobError(
            "The budget cannot be negative, and the cap is a whole number of epochs"
        )
    size = F.coalesce(word_count("text") if size is None else size, F.lit(0)).cast(
        "long"
    )
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)
    keyed_docs = docs.select(
        F.col(source_col).alias("source"), size.alias("size"), sample_key.alias("draw")
    )
    keyed_docs = materialize(keyed_docs)

    weights = weights.filter("weight > 0").groupBy("source")
    weights = weights.agg(F.sum("weight").cast("double").alias("weight"))
    sources = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        join_null_safe(sources, weights, ["source"], "left").fillna(0, "weight")
    )
    plans = _with_sampling_cutoff(
        water_fill(sources, budget_share, max_epochs), keyed_docs
    )

    plan_col = unique_column_name(docs, "plan")
    plan = F.col(plan_col)
    plans = materialize_for_join(plans.select(F.struct("*").alias(plan_col)))
    copies = plan["epochs"] + F.when(sample_key <= plan["last_draw"], 1).otherwise(0)
    new_columns = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies.cast("int"),
    }
    mixed = docs.join(plans, F.col(source_col).eqNullSafe(plan["source"])).withColumns(
        new_columns
    )
    return mixed.withColumn("taken", F.col("size") * F.col("copies")).drop(plan_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a 0-based `epoch` column."""
    epochs = F.sequence(F.lit(0), F.col("copies") - 1)
    return mixed.filter("copies > 0").withColumn("epoch", F.explode(epochs))


def water_fill(sources: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Add a `target` column computed from each source's `source_size` and `weight`.

    Each iteration clamps the sources that exceed their cap at the current level and redistributes
    the remaining budget. The level only increases, so the loop ends once no new source is clamped.
    """
    cap = F.col("source_size").cast("double") * max_epochs
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > cap
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_level = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = next_level


def _with_sampling_cutoff(targets: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Add each source's full `epochs` and `last_draw`, the key cutoff for its fractional epoch.

    Documents are selected in sample key order while at least half of the next one fits the budget.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")

    def split_ranges(
        cutoff_ranges: DataFrame, shift: int, next_shift: int
    ) -> DataFrame:
        """Split each source's key range into subranges, with the budget remaining before each."""
        bucketed = keyed_docs.withColumn("range", F.shiftright("draw", shift))
        in_range = join_null_safe(bucketed, cutoff_ranges, ["source", "range"])
        subranges = in_range.groupBy(
            "source", "room", F.shiftright("draw", next_shift).alias("range")
        )
        cumulative_size = F.sum("size").over(
            Window.partitionBy("source").orderBy("range")
        )
        remaining_budget = F.col("room") - (cumulative_size - F.col("size"))
        return subranges.agg(F.sum("size").alias("size")).withColumn(
            "room", remaining_budget
        )

    full_ranges = targets.select(
        "source", remainder.alias("room"), F.lit(0).cast("long").alias("range")
    )
    cutoff_ranges, shift = broadcast_if_small(full_ranges), _SAMPLE_KEY_BITS
    for next_shift in _RANGE_SHIFTS:
        refined_ranges = split_ranges(cutoff_ranges, shift, next_shift).filter(
            "room > 0 AND room <= size"
        )
        cutoff_ranges, shift = (
            materialize_for_join(refined_ranges.drop("size")),
            next_shift,
        )

    max_selected_key = F.max(F.when(2 * F.col("room") >= F.col("size"), F.col("range")))
    cutoff_key = F.coalesce(max_selected_key, F.min("range") - 1).alias("last_draw")
    cutoffs = split_ranges(cutoff_ranges, shift, 0).groupBy("source").agg(cutoff_key)
    return join_null_safe(
        targets.withColumn("epochs", epochs), cutoffs, ["source"], "left"
    )
