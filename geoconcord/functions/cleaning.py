"""Cleaning expressions for nested well records: dates, placeholder numbers, keys, text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder magnitude for unknown measurements: |x| at or above it means unknown.
SENTINEL_LIMIT = 1e30

_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
_US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def parse_date_text(x) -> Column:
    """'YYYY-MM-DD', 'YYYY-MM-DDTHH:MM:SS' or 'MM/DD/YYYY' naming a real date, as timestamp_ntz.

    Any other text, including impossible dates such as 2003-02-30, gives null.
    """
    s = _c(x)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i).cast("int")

    def build(y, m, d, hh=None, mi=None, ss=None) -> Column:
        zero = F.lit(0)
        ts = F.try_make_timestamp_ntz(y, m, d, hh if hh is not None else zero, mi if mi is not None else zero,
                                      ss if ss is not None else zero)
        return F.when(y >= 1, ts)

    return (
        F.when(s.rlike(_ISO_DATE), build(part(_ISO_DATE, 1), part(_ISO_DATE, 2), part(_ISO_DATE, 3)))
        .when(s.rlike(_ISO_DATETIME), build(part(_ISO_DATETIME, 1), part(_ISO_DATETIME, 2), part(_ISO_DATETIME, 3),
                                            part(_ISO_DATETIME, 4), part(_ISO_DATETIME, 5), part(_ISO_DATETIME, 6)))
        .when(s.rlike(_US_DATE), build(part(_US_DATE, 3), part(_US_DATE, 1), part(_US_DATE, 2)))
    )


def parse_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace date-text columns with parsed timestamps (one projection)."""
    return df.withColumns({c: parse_date_text(c) for c in columns})


def sentinel_to_null(x) -> Column:
    """Null for NaN or a placeholder of magnitude 1e30 or more; the value otherwise."""
    v = _c(x)
    return F.when(~F.isnan(v) & (F.abs(v) < SENTINEL_LIMIT), v)


def clean_sentinels(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: sentinel_to_null(c) for c in columns})


def surrogate_key(prefix: str, *columns) -> Column:
    """Lower-case hex SHA-256 of the compact JSON array [prefix, *columns] (null written as null)."""
    arr = F.array(F.lit(prefix), *[_c(c).cast("string") for c in columns])
    return F.sha2(F.to_json(arr), 256)


def python_float_text(x) -> Column:
    """A double as the shortest round-trip text in Python's style (1e+30, 26406000.0, nan)."""
    v = _c(x).cast("double")
    s = v.cast("string")
    mant = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 1)
    lead = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 2)
    frac = F.regexp_replace(F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 3), "0+$", "")
    exp = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 4).try_cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    point = exp + 1
    positional = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    exp_text = F.concat(F.when(exp < 0, "-").otherwise("+"), F.lpad(F.abs(exp).cast("string"), 2, "0"))
    scientific = F.concat(lead, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("e"),
                          exp_text)
    from_e = F.concat(sign, F.when((exp >= -4) & (exp < 16), positional).otherwise(scientific))
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("nan"))
        .when(v == float("inf"), F.lit("inf"))
        .when(v == float("-inf"), F.lit("-inf"))
        .when(mant != "", from_e)
        .otherwise(s)
    )
