"""Detect and redact PII with weak supervision, using only DataFrame functions.

1. Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
2. Spark counts candidates across the corpus, grouped by votes and features. There are at most
   25,344 groups (11 PII types, 288 vote and 8 shape combinations), regardless of corpus size.
3. Expectation-maximisation estimates each labeler's accuracy from those counts, and the resulting
   soft labels train a logistic span classifier.
4. The classifier is converted to a column expression that scores every candidate.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborfisc.llm import label_model, pii_labelers
from laborfisc.llm.frames import unique_column_name
from laborfisc.llm.pii_labelers import BASE_PII_TYPES, PII_TYPES
from laborfisc.operators.joins import materialize_for_join
from laborfisc.sources.scratch import materialize

MIN_PROBABILITY = 0.6
CONTEXT_CHARS = 40

_TEXT_KEY = ("id", "fingerprint")
_SPAN_POSITION_COLS = ("start", "order", "end", "byte_start", "byte_end")


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and the span classifier's feature weights."""

    accuracies: Mapping[str, float]
    weights: Mapping[str, float]

    def probability(self, features: Column) -> Column:
        """Return the probability that a candidate is PII, given its `features` struct."""
        log_odds = sum(features[name] * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-log_odds))


def find_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    min_probability: float = MIN_PROBABILITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `spans`, the PII detected in each full text. Fit a model on `docs` if none is given.

    A span has `start` and `end` in code points (end exclusive), the equivalent byte offsets,
    `kind`, `probability` and `is_base`. Base spans (valid email addresses, IPv4 addresses, card
    numbers and international phone numbers) are always kept. The classifier adds other candidates
    that do not overlap a base span. Spans are sorted by start, then in `PII_TYPES` order.

    Null or empty text has no spans. Duplicate rows count once in training and all receive their
    spans, as do rows with a null id. Empty input returns an empty result. Other columns are
    preserved, but an existing `spans` column is overwritten.
    """
    candidates = materialize(generate_candidate_spans(docs, id_col, text_col))
    model = model or fit_span_model(candidates)
    scored = candidates.withColumn("probability", model.probability(F.col("features")))
    meets_threshold = F.col("probability") >= min_probability
    accepted = _drop_redundant_spans(scored.filter(F.col("is_base") | meets_threshold))

    span = F.struct(*_SPAN_POSITION_COLS, "kind", "probability", "is_base")
    spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda x: x.dropFields("order")
    )
    detection_col = unique_column_name(docs, "found")
    detections = accepted.groupBy(*_TEXT_KEY).agg(spans.alias("spans"))
    detections = materialize_for_join(
        detections.select(F.struct("*").alias(detection_col))
    )
    join_condition = [
        F.col(id_col).eqNullSafe(F.col(detection_col)["id"]),
        F.xxhash64(text_col) == F.col(detection_col)["fingerprint"],
    ]
    annotated = docs.join(detections, join_condition, "left")
    return annotated.withColumn(
        "spans", F.coalesce(F.col(detection_col)["spans"], F.array())
    ).drop(detection_col)


def redact(annotated: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each span in `spans` with a PII type tag such as `[EMAIL]`, preserving other text.

    Overlapping spans are fully redacted and each produces its own tag. Null text stays null.
    """
    bytes_col = unique_column_name(annotated, "utf8")
    text_bytes = F.col(bytes_col)
    spans = F.col("spans")

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(
            text_bytes, start + 1, F.greatest(end - start, F.lit(0))
        ).cast("string")

    # The unredacted text lies exactly between the n-th smallest span end and the next span start.
    gap_starts = F.sort_array(F.array_prepend(spans["byte_end"], 0))
    gaps = F.zip_with(
        gap_starts,
        F.array_append(spans["byte_start"], F.length(text_bytes)),
        slice_text,
    )
    tags = F.transform(
        spans["kind"],
        lambda pii_type: F.concat(F.lit("["), F.upper(pii_type), F.lit("]")),
    )
    redacted = F.array_join(
        F.zip_with(gaps, tags, lambda gap, tag: F.concat_ws("", gap, tag)), ""
    )
    text = F.when(F.size(spans) > 0, redacted).otherwise(F.col(text_col))
    encoded = annotated.withColumn(bytes_col, F.col(text_col).cast("binary"))
    return encoded.withColumn(text_col, text).drop(bytes_col)


def generate_candidate_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per candidate span in each distinct (id, text), with `votes` and `features`."""
    pii_type = F.col("kind")
    value = F.col("value")
    left_context = F.col("before")
    matches = _find_pattern_matches(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    )
    matches = matches.withColumn("valid", pii_labelers.is_valid(pii_type, value))
    votes = pii_labelers.apply_labeling_functions(
        pii_type, value, F.col("valid"), left_context, F.col("after")
    )
    features = {
        **{name: F.col("votes")[name] for name in votes},
        **pii_labelers.extract_shape_features(value, left_context),
        **{f"is_{t.name}": (pii_type == t.name).cast("int") for t in PII_TYPES},
    }
    return matches.withColumn("votes", _named_struct(votes)).select(
        *_TEXT_KEY,
        *_SPAN_POSITION_COLS,
        "kind",
        "votes",
        _named_struct(features).alias("features"),
        (pii_type.isin(*BASE_PII_TYPES) & F.col("valid")).alias("is_base"),
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the label model and classifier on all candidates from `generate_candidate_spans`."""
    labelers, feature_names = (
        candidates.schema[column].dataType.names for column in ("votes", "features")
    )
    combinations = sorted(candidates.groupBy("votes", "features").count().collect())
    votes = np.array([row["votes"] for row in combinations], float).reshape(
        -1, len(labelers)
    )
    features = np.array([row["features"] for row in combinations], float).reshape(
        -1, len(feature_names)
    )
    counts = np.array([row["count"] for row in combinations], float)

    accuracies = label_model.estimate_accuracies(votes, counts)
    soft_labels = label_model.compute_posteriors(votes, accuracies)
    weights = label_model.fit_classifier(features, soft_labels, counts)
    return SpanModel(
        dict(zip(labelers, accuracies.tolist())),
        dict(zip(feature_names, weights.tolist())),
    )


def _find_pattern_matches(texts: DataFrame) -> DataFrame:
    """Find the leftmost non-overlapping matches of each PII type, with their offsets and context.

    Splitting on a pattern yields the gaps between its matches, and offsets are cumulative sums of
    the gap and match lengths. Only matches are shuffled, never the full texts.
    """
    text = F.col("text")

    def extract_matches(order: int, pii_type: pii_labelers.PiiType) -> Column:
        may_match = (
            F.col("has_digit")
            if pii_type.marker is None
            else text.contains(pii_type.marker)
        )
        values = F.when(
            may_match, F.regexp_extract_all(text, F.lit(pii_type.pattern), 0)
        )
        return _named_struct(
            {"order": F.lit(order), "kind": F.lit(pii_type.name), "values": values}
        )

    matches_by_type = F.array(
        *(extract_matches(order, pii_type) for order, pii_type in enumerate(PII_TYPES))
    )
    hits = F.inline(F.filter(matches_by_type, lambda x: F.size(x["values"]) > 0))
    hits = texts.withColumn("has_digit", text.rlike("[0-9]")).select("id", "text", hits)
    gaps = F.coalesce(
        *(F.when(F.col("kind") == t.name, F.split(text, t.pattern)) for t in PII_TYPES)
    )
    hits = hits.withColumns({"fingerprint": F.xxhash64(text), "gaps": gaps})
    preceding = F.slice("gaps", 1, F.size("values")).alias("preceding")
    following = F.slice("gaps", 2, F.size("values")).alias("following")
    zipped = F.posexplode(F.arrays_zip("values", preceding, following)).alias(
        "number", "match"
    )
    key_cols = (*_TEXT_KEY, "kind", "order")
    matches = hits.select(*key_cols, zipped).select(
        *key_cols,
        "number",
        F.col("match.values").alias("value"),
        F.length("match.preceding").alias("gap_chars"),
        F.octet_length("match.preceding").alias("gap_bytes"),
        F.right("match.preceding", F.lit(CONTEXT_CHARS)).alias("before"),
        F.left("match.following", F.lit(1)).alias("after"),
    )

    cumulative_window = Window.partitionBy(*key_cols).orderBy("number")
    n_chars = F.length("value")
    n_bytes = F.octet_length("value")
    end = F.sum(F.col("gap_chars") + n_chars).over(cumulative_window).cast("int")
    byte_end = F.sum(F.col("gap_bytes") + n_bytes).over(cumulative_window).cast("int")
    starts = {
        "start": F.col("end") - n_chars,
        "byte_start": F.col("byte_end") - n_bytes,
    }
    deduplicated = matches.repartition(*_TEXT_KEY).distinct()
    return deduplicated.withColumns({"end": end, "byte_end": byte_end}).withColumns(
        starts
    )


def _drop_redundant_spans(spans: DataFrame) -> DataFrame:
    """Drop non-base spans that overlap a base span or are contained in an earlier span."""
    text_window = Window.partitionBy(*_TEXT_KEY)
    max_base_end = F.max(F.when(F.col("is_base"), F.col("end"))).over(
        text_window.orderBy("start")
    )
    next_base_start = F.min(F.when(F.col("is_base"), F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    preceding_window = text_window.orderBy("start", "order").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_contained = F.max("end").over(preceding_window) >= F.col("end")
    is_redundant = (
        (max_base_end > F.col("start"))
        | (next_base_start < F.col("end"))
        | is_contained
    )
    return spans.withColumn("redundant", is_redundant).filter(
        "is_base OR redundant IS NOT TRUE"
    )


def _named_struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*(column.alias(name) for name, column in fields.items()))
