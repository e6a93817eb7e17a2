"""Text expressions: payload decoding and Java-compatible splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(payload: Column) -> Column:
    """Decode a binary payload as UTF-8, replacing invalid bytes by U+FFFD.

    A null payload stays null and an empty one is the empty string.  Runs in the
    JVM: ``cast`` keeps the raw bytes and ``make_valid_utf8`` repairs them.
    """
    return F.make_valid_utf8(payload.cast("string"))


def split_on_spaces(line: Column) -> Column:
    """Split on single spaces like ``String.split(" ")`` on the JVM.

    Inner and leading empty tokens are kept, trailing ones dropped; an empty
    line gives one empty token and a line of only spaces gives none.  Tabs,
    carriage returns and case are kept.  Spark's ``split`` keeps trailing
    empties, so the line is right-trimmed of spaces (only ``' '``) first.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
