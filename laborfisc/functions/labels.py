"""Map source system codes to labels. Unmapped codes return null."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.functions import ColumnOrName, as_column
from laborfisc.functions.text import is_digits, parse_integer

OCCUPATION_DIGITS = 6
INDUSTRY_DIGITS = 7


def text_array(values: Iterable[object]) -> Column:
    """Build a constant string array, sent to Spark as a single literal regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def decode(code: ColumnOrName, labels: Mapping[object, str]) -> Column:
    """Look up the label for `code` in `labels`."""
    entries = [F.lit(item) for entry in labels.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), code)


def decode_range(number: ColumnOrName, ranges: Mapping[str, tuple[int, int]]) -> Column:
    """Return the label of the first inclusive range containing a small integer.

    The ranges are expanded into an array, so each row needs one lookup and evaluates `number` once.
    """
    min_value = min(map(min, ranges.values()))
    max_value = max(map(max, ranges.values()))
    labels = [
        next(
            (label for label, (low, high) in ranges.items() if low <= value <= high),
            None,
        )
        for value in range(min_value, max_value + 1)
    ]
    return F.get(text_array(labels), F.try_subtract(number, F.lit(min_value)))


def age_band(age: ColumnOrName) -> Column:
    """Map an age from 1 to 120 to its age band."""
    return decode_range(age, codes.AGE_BANDS)


def education_level(code: ColumnOrName) -> Column:
    """Map an employment link's education code to its education level."""
    return decode(code, codes.LINK_EDUCATION)


def education_order(level: ColumnOrName) -> Column:
    """Return the 1-based sort order of an education level, with unknown levels last."""
    position = F.array_position(text_array(codes.EDUCATION_LEVELS), as_column(level))
    return (
        F.when(position > 0, position)
        .otherwise(len(codes.EDUCATION_LEVELS) + 1)
        .cast("int")
    )


def sector(industry: ColumnOrName) -> Column:
    """Map an industry code, without normalizing it, to its sector, or 'Desconhecido' if invalid."""
    industry = as_column(industry)
    label = decode_range(
        parse_integer(F.substring(industry, 1, 2)), codes.SECTOR_DIVISIONS
    )
    return F.when(industry != "", F.coalesce(label, F.lit(codes.UNKNOWN)))


def restore_leading_zero(industry: ColumnOrName) -> Column:
    """Restore the leading zero lost when an industry code was stored as a number."""
    trimmed = F.trim(industry)
    needs_padding = is_digits(trimmed, INDUSTRY_DIGITS - 1)
    return F.when(needs_padding, F.concat(F.lit("0"), trimmed)).otherwise(
        as_column(industry)
    )


def occupation_group(occupation: ColumnOrName) -> Column:
    """Return an occupation code's major group (first digit), or 'Desconhecido' if malformed."""
    is_valid = is_digits(occupation, OCCUPATION_DIGITS)
    return F.when(is_valid, F.substring(occupation, 1, 1)).otherwise(codes.UNKNOWN)


def state_name(code: ColumnOrName) -> Column:
    """Return the name of a southern state, falling back to the code for other states."""
    return F.coalesce(decode(code, codes.STATE_NAMES), as_column(code).cast("string"))


def tax_description(tax: ColumnOrName) -> Column:
    """Format a tax column name for reports: 'ipi_fumo' becomes 'IPI FUMO'."""
    return F.upper(F.translate(tax, "_", " "))
