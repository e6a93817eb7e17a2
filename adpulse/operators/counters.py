"""Counter-table merges: add-on-conflict, insert-if-absent and look-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_counts(stored: DataFrame, delta: DataFrame, keys: list[str],
               value: str = "count") -> DataFrame:
    """Stored counters after adding ``delta``: new keys inserted, others increased.

    Both sides are partially aggregated before one shuffle on ``keys``.
    """
    both = stored.select(*keys, F.col(value).cast("bigint").alias(value)).unionByName(
        delta.select(*keys, F.col(value).cast("bigint").alias(value)))
    return both.groupBy(*keys).agg(F.sum(value).alias(value))


def insert_if_absent(existing: DataFrame, candidates: DataFrame, key: str = "userid",
                     added_at: Column | None = None) -> DataFrame:
    """A set table after adding ``candidates``; keys already present stay once.

    Existing rows keep every column; a new row gets ``added_at`` (the write
    time by default).  Adding the same keys again changes nothing.
    """
    stamp = added_at if added_at is not None else F.current_timestamp()
    fresh = (candidates.select(key).where(F.col(key).isNotNull()).distinct()
             .join(existing.select(key), key, "left_anti")
             .withColumn("added_at", stamp.cast("timestamp")))
    return existing.unionByName(fresh, allowMissingColumns=True)


def lookup_totals(keys_seen: DataFrame, stored: DataFrame, keys: list[str],
                  value: str = "count", alias: str = "stored") -> DataFrame:
    """The stored value of each distinct key seen, 0 when there is none."""
    distinct_keys = keys_seen.select(*keys).distinct()
    found = distinct_keys.join(stored.select(*keys, value), keys, "left")
    return found.select(*keys, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(alias))
