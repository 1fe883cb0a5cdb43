"""Parsing raw feed text: strict ISO dates and plain decimal numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A plain decimal number: optional sign, digits, optionally a point and more digits.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Values that mean "no figure" rather than a malformed one.
NO_FIGURE_VALUES = ("", "NaN")


def strict_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; any other shape or an impossible date gives NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def trimmed(text: Column) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_decimal_text(text: Column) -> Column:
    """True when the trimmed text is a plain decimal number with a point as separator."""
    return F.coalesce(trimmed(text).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_text(text: Column) -> Column:
    """Trimmed text read as a double; empty, ``NaN`` or any non-number gives NULL."""
    clean = trimmed(text)
    return F.when(clean.rlike(DECIMAL_PATTERN), clean.cast("double"))


def is_no_figure(text: Column) -> Column:
    """True when the trimmed text is empty or ``NaN``: a missing figure, not a malformed one."""
    return trimmed(text).isin(*NO_FIGURE_VALUES)
