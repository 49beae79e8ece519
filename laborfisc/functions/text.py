"""Parse numbers, labels and CSV fields from raw strings. Unparseable values become null."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from laborfisc.functions import ColumnOrName, as_column

_INTEGER_PATTERN = r"^ *[+-]?\d+(\.0+)? *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_CSV_FIELD_PATTERN = r',(?:"((?:[^"]|"")*+)"(?=,|\z)|([^,]*))'


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def is_digits(text: ColumnOrName, length: int) -> Column:
    """Check whether the string is exactly `length` ASCII digits. Return false for null."""
    return F.coalesce(as_column(text).rlike(rf"^[0-9]{{{length}}}\z"), F.lit(False))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer, allowing a sign and surrounding spaces."""
    text = as_column(text)
    # Failed casts incur exception overhead, so skip alphabetic strings, which sort after digits.
    return F.when(text < "A", text.try_cast("int"))


def parse_number(text: ColumnOrName, decimal_comma: bool = True) -> Column:
    """Parse a finite decimal number as a double. A plain cast would also accept 'NaN' and '17d'."""
    text = F.replace(text, F.lit(","), F.lit(".")) if decimal_comma else as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Cast text to a string, integer or decimal. Return null for empty input or a lossy cast.

    Trailing fractional zeros are allowed, such as '7.0' for an integer.
    """
    text = as_column(text)
    if isinstance(data_type, StringType):
        return empty_to_null(text)
    if isinstance(data_type, DecimalType):
        fits_scale = text.rlike(
            rf"^ *[+-]?(?=\.?\d)\d*(\.\d{{0,{data_type.scale}}}0*)? *\z"
        )
        return F.when(fits_scale, text.try_cast(data_type))
    integer_part = F.substring_index(text, ".", 1)
    return F.when(text.rlike(_INTEGER_PATTERN), integer_part.try_cast(data_type))


def fold_accents(text: ColumnOrName) -> Column:
    """Normalize text to lowercase ASCII, so that 'Região' and 'REGIAO' compare equal.

    Spark has no Unicode normalization. Each character is mapped to the ASCII part of its NFKD form
    if that is a single character or an expanded Latin ligature, and is dropped otherwise.
    """
    for ligature in map(chr, range(ord("ﬀ"), ord("ﬆ") + 1)):
        text = F.replace(text, F.lit(ligature), F.lit(_to_ascii(ligature)))
    transliterated = F.translate(text, *_build_ascii_translation())
    return F.lower(F.regexp_replace(transliterated, r"[^\x00-\x7F]", ""))


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line on commas outside double quotes and unquote the fields."""
    line = as_column(line)
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(","), line), _CSV_FIELD_PATTERN, "\n$1$2"
    )
    unquoted = F.regexp_replace(newline_delimited, '^\n|"(")', "$1")
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",")
    )


def _to_ascii(char: str) -> str:
    return "".join(filter(str.isascii, unicodedata.normalize("NFKD", char)))


@cache
def _build_ascii_translation() -> tuple[str, str]:
    decomposable_chars = filter(
        unicodedata.decomposition, map(chr, range(0x80, 0x10000))
    )
    ascii_forms = {char: _to_ascii(char) for char in decomposable_chars}
    translation = {char: form for char, form in ascii_forms.items() if len(form) == 1}
    return "".join(translation), "".join(translation.values())
