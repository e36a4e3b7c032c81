"""Column expressions shared by the operators.

All of them are Spark built-ins, so they stay inside whole-stage code generation.
Time handling never depends on the session time zone: dates and hours are derived
arithmetically from epoch microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Money is summed in whole micro-units (long), so totals are exact and do not
# depend on the order in which partitions are combined.
_MONEY_SCALE = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column, places: int | None = 2) -> Column:
    """``numerator / denominator`` as a double, NULL on a zero or NULL divisor.

    With ``places`` the result is rounded half away from zero as
    ``round(x * 10^places) / 10^places``; ``None`` leaves it unrounded.
    """
    x = F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
    if places is None:
        return x
    scale = float(10**places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def money_units(c: str | Column) -> Column:
    """A money value as a long count of micro-units; NULL counts as 0."""
    return F.coalesce(F.round(col(c) * F.lit(float(_MONEY_SCALE)), 0).cast("long"), F.lit(0))


def money(c: str | Column) -> Column:
    """Exact, order-independent sum of a money column, NULL counted as 0 (a double).

    Over no rows at all the sum is NULL, as SQL's SUM.
    """
    return F.sum(money_units(c)) / F.lit(float(_MONEY_SCALE))


def micros_to_date(micros: str | Column) -> Column:
    """UTC calendar date of epoch microseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def micros_to_hour(micros: str | Column) -> Column:
    """Epoch microseconds truncated to the UTC hour, as a timestamp."""
    m = col(micros)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def monday(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(col(d), "week")


def flag(condition: Column) -> Column:
    """A 0/1 long flag; NULL conditions count as 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("long")


def params_with_key(params: str | Column, key: str) -> Column:
    """The entries of a key/value parameter list whose key equals ``key`` exactly."""
    return F.filter(col(params), lambda p: p["key"] == F.lit(key))


def key_count(params: str | Column, key: str) -> Column:
    """How many entries of a parameter list carry ``key`` (0 for a NULL list).

    Built from array built-ins that compile to generated code (no lambda).
    """
    keys = col(params).getField("key")
    return F.coalesce(F.size(keys) - F.size(F.array_remove(keys, F.lit(key))), F.lit(0))


def param_value(
    params: str | Column,
    key: str,
    field: str = "int_value",
    on_repeat: str = "fail",
) -> Column:
    """One typed value from an event's key/value parameter list.

    NULL when the list is NULL or empty, when no entry has ``key`` or when that
    entry's ``field`` is NULL.  ``on_repeat`` decides what a list holding ``key``
    twice gives: ``"fail"`` raises (the lookup is a scalar subquery in spirit),
    ``"null"`` gives NULL and ``"first"`` takes the first entry.  The lookup uses
    ``array_position`` over the key array, which stays inside whole-stage code
    generation, unlike a lambda over the entries.
    """
    p = col(params)
    pos = F.array_position(p.getField("key"), F.lit(key))
    value = F.when(pos > 0, F.element_at(p.getField("value").getField(field), pos.cast("int")))
    if on_repeat == "first":
        return value
    repeats = key_count(p, key) > 1
    if on_repeat == "null":
        return F.when(repeats, F.lit(None)).otherwise(value)
    if on_repeat == "fail":
        return F.when(repeats, F.raise_error(F.lit(f"event holds the parameter '{key}' more than once"))).otherwise(
            value
        )
    raise ValueError(f"unknown on_repeat mode: {on_repeat!r}")


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits of the SHA-256 digest of some columns, equal for rows that grouping by them puts together.

    Nested values, the order of lists and NULLs count.  It stands for a wide row where
    rows are compared, so that only 16 bytes of each are kept in memory and shuffled.
    """
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    # Zero has two signs as text but is one value.  Quotes inside of values are escaped.
    text = F.regexp_replace(text, r'(?<!\\)":-0\.0(?=[,}])', '":0.0')
    # Text that is not valid UTF-8 loses bytes in JSON, so the hash of the stored bytes goes in too.
    return F.unhex(F.left(F.sha2(F.concat(text, F.xxhash64(*columns).cast("string")), 256), F.lit(32)))
