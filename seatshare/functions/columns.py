"""Column expressions shared by the apportionment jobs.

Every helper returns a ``Column`` built from built-in Spark functions, so the
expressions stay inside whole-stage code generation and never call Python per
row.  Helpers exist only where Spark's default differs from the behaviour the
jobs need (null-safe division, half-even rounding, title case that breaks at
hyphens, padding that never shortens, number labels without trailing zeros).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels of the log representation index (house and senate reports).
OVER = "Overrepresented"
UNDER = "Underrepresented"
LOG_FAIR = "One person, one vote"
# Middle band label of the linear index (municipal and district reports).
LINEAR_FAIR = "Directly Represented"

# Sentinel written for a missing value inside text labels.
MISSING_TEXT = "NA"


def col(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Floating-point division that yields null on a zero or null denominator."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def log_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``ln(numerator / denominator)``; null when the quotient is not positive."""
    q = ratio(numerator, denominator)
    return F.when(q > 0, F.ln(q))


def replace_in_turn(text: str | Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Replace every occurrence of each searched text, one pair after the other.

    Searched text is literal and its case matters.  A later pair sees what the earlier
    ones left; text that no pair finds stays as it is.
    """
    return reduce(lambda left, pair: F.replace(left, F.lit(pair[0]), F.lit(pair[1])), replacements, col(text))


def nearest_decade(year: str | Column) -> Column:
    """Align a year to the nearest multiple of ten, halves to even (1785 -> 1780)."""
    return F.bround(col(year).cast("int"), -1).cast("int")


def whole_number(text: str | Column) -> Column:
    """Parse text with thousands separators (``"4,502"``) as a whole number.

    Null when the text is null, empty or not a whole number (for example ``"-"``
    or ``"12.5"``).
    """
    return F.regexp_replace(col(text), ",", "").try_cast("bigint")


def log_band(index: str | Column, tol: float = 0.05) -> Column:
    """Band of a log index: limits ``ln(1/(1-tol))`` and ``ln(1/(1+tol))``.

    Limits are strict, so a value exactly on a limit, or null, gets no band.
    """
    hi = math.log(1.0 / (1.0 - tol))
    lo = math.log(1.0 / (1.0 + tol))
    c = col(index)
    return (
        F.when(c > F.lit(hi), OVER)
        .when(c < F.lit(lo), UNDER)
        .when((c > F.lit(lo)) & (c < F.lit(hi)), LOG_FAIR)
    )


def linear_band(index: str | Column, tol: float = 0.05) -> Column:
    """Band of a linear index with strict limits ``tol`` and ``-tol``."""
    c = col(index)
    return (
        F.when(c > F.lit(tol), OVER)
        .when(c < F.lit(-tol), UNDER)
        .when((c > F.lit(-tol)) & (c < F.lit(tol)), LINEAR_FAIR)
    )


def title_case(text: str | Column) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    Words break at spaces and at hyphens (``wilkes-barre`` -> ``Wilkes-Barre``).
    ``initcap`` alone breaks only at spaces, so each hyphen part is title-cased
    separately.
    """
    parts = F.split(col(text), "-", -1)
    return F.array_join(F.transform(parts, lambda w: F.initcap(w)), "-")


def remove_punctuation(text: str | Column) -> Column:
    """Remove every Unicode punctuation character (apostrophes, periods, commas)."""
    return F.regexp_replace(col(text), r"\p{P}", "")


def pad_left(text: str | Column, width: int, fill: str = "0") -> Column:
    """Left-pad to at least ``width`` characters; longer text is never cut."""
    c = col(text)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, fill))


def plain_number(x: str | Column, digits: int) -> Column:
    """Round half-even and print without trailing zeros; ``NA`` for null.

    ``12.0`` prints as ``12`` and ``0.50`` as ``0.5``, as a report label shows it.
    """
    rounded = F.bround(col(x).cast("double"), digits)
    text = rounded.cast(f"decimal(38,{digits})").cast("string")
    if digits > 0:
        text = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
        text = F.regexp_replace(text, r"\.$", "")
    return F.coalesce(text, F.lit(MISSING_TEXT))


def text_or_na(x: str | Column) -> Column:
    """The value as text, ``NA`` when null (for labels and keys)."""
    return F.coalesce(col(x).cast("string"), F.lit(MISSING_TEXT))


def strip_newlines(text: str | Column) -> Column:
    """Remove every line-break character."""
    return F.regexp_replace(col(text), "[\r\n]", "")


def trim_space(text: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(text), r"^\s+|\s+$", "")


def remove_first(text: str | Column, literal: str) -> Column:
    """Remove only the first occurrence of a literal character."""
    esc = re.escape(literal)
    return F.regexp_replace(col(text), f"(?s)^(.*?){esc}", "$1")


def collapse_space(text: str | Column) -> Column:
    """Collapse runs of white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(col(text), r"\s+", " "))
