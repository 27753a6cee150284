"""String helpers. Trimming strips outer spaces (U+0020) only, not tabs or no-break spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, replace, trim, upper, when


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or all spaces. Never null."""
    text = col(text) if isinstance(text, str) else text
    # The first predicate is logically redundant, but it enables Parquet page skipping.
    return (text.isNull() | (text < "!")) & coalesce(trim(text) == "", lit(True))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def normalize_text(text: Column | str) -> Column:
    """Normalize a description for comparison: trim, uppercase and convert blanks to null."""
    # Spark uppercases using the JVM locale, and a Turkish locale maps "i" to a dotted capital.
    return upper(replace(trim_to_null(text), lit("i"), lit("I")))
