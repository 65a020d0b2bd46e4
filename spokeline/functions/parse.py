"""Text-to-type parsing with NULL on failure, as the validated tables need it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A zone-less timestamp with a space or a 'T' between date and time.
LOCAL_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"


# Digits with an optional sign, point and exponent; no type suffix as in Java's `12.5d`.
NUMBER_PATTERN = r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def to_double(col: Column) -> Column:
    """Parse a double; unparseable text, NaN and infinity, spelled or by size, give NULL."""
    x = F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def to_whole(col: Column) -> Column:
    """Parse a number and round it half-up to a whole bigint; unparseable gives NULL."""
    return col.try_cast("decimal(38,0)").try_cast("bigint")


def to_date(col: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a calendar date in the given pattern; anything else gives NULL."""
    return F.call_function("try_to_date", col, F.lit(fmt))


def to_local_timestamp(col: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss' into a zone-less timestamp."""
    ok = col.rlike(LOCAL_TIMESTAMP_PATTERN)
    return F.when(ok, F.regexp_replace(col, "T", " ").try_cast("timestamp_ntz"))


def to_bool(col: Column) -> Column:
    """Yes/no text to boolean: 1/true/t/yes/y and 0/false/f/no/n, trimmed, any case."""
    v = F.lower(F.trim(col))
    return (
        F.when(v.isin("1", "true", "t", "yes", "y"), F.lit(True))
        .when(v.isin("0", "false", "f", "no", "n"), F.lit(False))
    )


def flag(cond: Column) -> Column:
    """1 where the condition holds, else 0 (a NULL condition gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def truthy(cond: Column) -> Column:
    """True where the condition holds, else False (a NULL condition gives False)."""
    return F.when(cond, F.lit(True)).otherwise(F.lit(False))
