"""Counter tables kept as a seed plus one delta partition per applied batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.counters import add_counts


class CounterStore:
    """A counter table under ``folder``: ``seed`` plus deltas, one partition per batch id.

    Applying a delta overwrites the partition of its batch id, so the batch id
    is recorded with the merge and applying the same batch again changes
    nothing.  The merged table is the seed plus the sum of all deltas.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, keys: list[str],
                 seed: DataFrame | None = None, value: str = "count"):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/{name}_deltas"
        self.keys = keys
        self.value = value
        self.seed = seed

    def apply(self, delta: DataFrame, batch_id: int) -> None:
        """Record ``delta`` (keys + value) as the contribution of ``batch_id``.

        Its rows are written as they come: merging adds up those of a key, and grouping a
        counted delta once more would only hold all its keys in memory again.
        """
        rows = delta.select(*self.keys, F.col(self.value).cast("bigint").alias(self.value))
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def deltas(self) -> DataFrame:
        return self.spark.read.option("basePath", self.path).parquet(self.path)

    def merged(self) -> DataFrame:
        """The counter table: seed (if any) plus every applied delta."""
        deltas = self.deltas().select(*self.keys, self.value)
        if self.seed is None:
            return deltas.groupBy(*self.keys).agg(F.sum(self.value).alias(self.value))
        return add_counts(self.seed, deltas, self.keys, self.value)

    def write_merged(self, path: str) -> DataFrame:
        """Write the merged table to ``path`` (replacing it) and return it read back."""
        self.merged().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
