"""Text and key column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as Python's str.split() sees it.
_WS = r"(?U)\s"


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def strip_ws(x) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_c(x), rf"^{_WS}+|{_WS}+$", "")


def normalize_text(x) -> Column:
    """Upper-case, trim, collapse white-space runs to one space, drop '.' and ','.

    Empty text becomes null, so 'Acme  Oil, L.L.C.' and 'ACME OIL LLC' compare equal.
    """
    s = strip_ws(F.upper(_c(x)))
    s = F.regexp_replace(s, rf"{_WS}+", " ")
    s = F.regexp_replace(s, r"[.,]", "")
    return F.when(s != "", s)


def decimal_text_to_double(x) -> Column:
    """Trimmed decimal text such as ' -97.1139255 ' as a double; any other text gives null."""
    s = strip_ws(_c(x))
    return F.when(s.rlike(r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), s.try_cast("double"))


def digits_only(x) -> Column:
    """The ASCII digits of a text, other characters removed."""
    return F.regexp_replace(_c(x), r"[^0-9]", "")


def ten_digit_key(x) -> Column:
    """First 10 digits of a key once non-digits are removed; null when fewer than 10 remain."""
    d = digits_only(x)
    return F.when(F.length(d) >= 10, F.substring(d, 1, 10))


def sorted_joined(values: Column, sep: str = "|") -> Column:
    """Sorted distinct values of an array joined by ``sep``; null when there are none."""
    arr = F.array_sort(F.array_distinct(values))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))
