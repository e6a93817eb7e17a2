"""Click-line expressions: parsing, validation, time labels and batch ids.

A click line is ``ts_ms area city userid adid``: five or more fields split on
single spaces, trailing empty fields dropped.  The first field is the event
time in epoch milliseconds, an ASCII digit string with an optional sign that
fits in 64 bits.  Extra fields are ignored; a doubled space makes an empty
field and shifts the rest.  Ids are strings: ``"01"`` and ``"1"`` differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


CLICK_COLUMNS = ("ts_ms", "area", "city", "userid", "adid")

# Reasons a click-log message is quarantined, in the order they are checked.
NULL_OR_EMPTY = "null_or_empty"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"

# ASCII digits with an optional sign and nothing else; ``\z`` so that a final
# line break does not slip through as it would with ``$``.
_TIMESTAMP_PATTERN = r"^[+-]?[0-9]+\z"

# Five fields or more once trailing empty fields are dropped: four single-space
# separators, then some non-space character after the fourth.  DOTALL so that
# ``.`` also crosses carriage returns and other line breaks.
_FIVE_FIELDS_PATTERN = r"(?s)^[^ ]* [^ ]* [^ ]* [^ ]* .*[^ ]"

# Epoch milliseconds of 0001-01-01 and of the last millisecond of 9999: the
# span in which a day or minute label is defined.
_MIN_LABEL_MS = -62135596800000
_MAX_LABEL_MS = 253402300799999


def click_timestamp(line: Column) -> Column:
    """The first field as epoch milliseconds, or null if it is not a valid one."""
    first = F.substring_index(line, " ", 1)
    return F.when(first.rlike(_TIMESTAMP_PATTERN), first.try_cast("bigint"))


def is_click_line(line: Column) -> Column:
    """True for a valid click line (see the module docstring); never null."""
    valid = line.rlike(_FIVE_FIELDS_PATTERN) & click_timestamp(line).isNotNull()
    return F.coalesce(valid, F.lit(False))


def click_reject_reason(line: Column) -> Column:
    """Why a line is not a valid click, or null if it is one."""
    return (
        F.when(line.isNull() | (line == ""), F.lit(NULL_OR_EMPTY))
        .when(~line.rlike(_FIVE_FIELDS_PATTERN), F.lit(TOO_FEW_FIELDS))
        .when(click_timestamp(line).isNull(), F.lit(BAD_TIMESTAMP))
    )


def click_fields(line: Column) -> list[Column]:
    """``ts_ms, area, city, userid, adid`` of a valid click line.

    The split stops after the sixth piece, so a long tail of extra fields or a
    large payload is not cut into pieces that are thrown away.
    """
    parts = F.split(line, " ", 6)
    return [click_timestamp(line).alias("ts_ms"),
            F.get(parts, 1).alias("area"),
            F.get(parts, 2).alias("city"),
            F.get(parts, 3).alias("userid"),
            F.get(parts, 4).alias("adid")]


def _local_wall_clock(ts_ms: Column, tz: str) -> Column:
    """Event time as a zone-free wall clock in ``tz``.

    The cast to ``timestamp_ntz`` and ``convert_timezone`` both use the session
    zone as their source, so the result does not depend on that setting.
    Timestamps outside years 1 to 9999 give null instead of failing.
    """
    in_range = ts_ms.between(_MIN_LABEL_MS, _MAX_LABEL_MS)
    instant = F.timestamp_millis(F.when(in_range, ts_ms))
    return F.convert_timezone(None, F.lit(tz), instant.cast("timestamp_ntz"))


def click_day(ts_ms: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd`` of the event time in zone ``tz``; late clicks keep their day."""
    return F.date_format(_local_wall_clock(ts_ms, tz), "yyyy-MM-dd")


def click_minute(ts_ms: Column, tz: str = "UTC") -> Column:
    """``HH:mm`` of the event time in zone ``tz``, without the date."""
    return F.date_format(_local_wall_clock(ts_ms, tz), "HH:mm")


def arrival_batch(arrival: Column, seconds: int = 3) -> Column:
    """Micro-batch id of an arrival time: batch n covers [n*s, n*s + s) seconds.

    Integer arithmetic on epoch microseconds, floored for times before 1970.
    """
    if seconds <= 0:
        raise ValueError("batch width must be positive")
    micros = F.unix_micros(arrival)
    width = F.lit(seconds * 1_000_000)
    # The numerator is an exact multiple of the width, so the quotient is exact.
    return ((micros - F.pmod(micros, width)) / width).cast("bigint")


def click_line(ts_ms: Column, area: Column, city: Column, userid: Column,
               adid: Column) -> Column:
    """Format a click back into its log line: five fields joined by one space.

    ``concat_ws`` would skip null fields and shift the rest, so a click with any
    null field gives a null line.
    """
    fields = [ts_ms.cast("string"), area, city, userid, adid]
    any_null = F.lit(False)
    for field in fields:
        any_null = any_null | field.isNull()
    return F.when(~any_null, F.concat_ws(" ", *fields))
