"""Text cleansing and strict typing of scraped values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field markers that the chart CSV reader treats as a missing value.
MISSING_MARKERS = ("", "N/A", "n/a", "NA", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>")

# The re-release suffix removed from chart titles; other years are kept.
RERELEASE_SUFFIX = "\n2022 Re-release"

_EDGE_SPACE = r"^\s+|\s+$"


def missing_to_null(c: Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """NULL when the whole value equals one of ``markers``; otherwise the value."""
    return F.when(~c.isin(*markers), c)


def remove_chars(c: Column, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")


def strip_commas(c: Column) -> Column:
    return remove_chars(c, ",")


def strip_currency(c: Column) -> Column:
    return remove_chars(c, "$")


def dash_to_zero(c: Column) -> Column:
    """Every '-' becomes '0' (a chart shows '-' when no theatre count is reported)."""
    return F.translate(c, "-", "0")


def strip_suffix(c: Column, suffix: str = RERELEASE_SUFFIX) -> Column:
    """Remove every occurrence of ``suffix``."""
    return F.replace(c, F.lit(suffix), F.lit(""))


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (blanks, tabs, line breaks)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def strict_bigint(c: Column) -> Column:
    """An optional sign and digits, surrounding white space ignored, as BIGINT; else NULL.

    Fractions, currency signs, dashes and words give NULL rather than a guess,
    and so do values beyond the BIGINT range.
    """
    t = trim_space(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def strict_date(c: Column, pattern: str = "yyyy-MM-dd", shape: str = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") -> Column:
    """A DATE read with ``pattern`` when the text has the expected ``shape``; else NULL."""
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))


def day_key(c: Column) -> Column:
    """A date written as yyyyMMdd, the name of a run's lake folders."""
    return F.date_format(c, "yyyyMMdd")


def conversion_failed(text: Column, typed: Column) -> Column:
    """True when a present value could not be converted."""
    return text.isNotNull() & typed.isNull()
