"""Mix sources to target weights, to the word.

Every document gets a hash-random key.  Sources share the corpus's words by weight,
but none gives more than a few times its own size.  A source is read in key order,
over and over, until its budget is used up: prefix sums of word counts over ranges of
keys find the range, and then the document, where the last pass ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import broadcast_if_small, stored

WORDS = r"[^\x20\x09-\x0D]+"

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
#: Keys are split into 2**KEY_BITS ranges, so a task orders that share of a source at most.
KEY_BITS = 12


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_budgets(ranges: DataFrame, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """Each source's size and target, from the words per source and key range.

    Sources in code-point order, null last, take ``weights`` in turn.  The common
    water level is the share per unit of weight at which the targets, each capped at
    ``most_epochs`` times its source, use up the whole size.  It is the highest of the
    levels that follow when only the first sources, by cap per weight, are capped.
    """
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = sizes.select("*", (most_epochs * F.col("source_size")).alias("cap"),
                           F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"))
    whole = Window.partitionBy(F.lit(1))
    before = whole.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0))
    taken = F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", (F.sum("source_size").over(whole) - capped)
                                / (F.sum("weight").over(whole) - taken))
    return levels.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.col("weight") * F.max("level").over(whole)).alias("target"))


def mixing_plan(documents: DataFrame, id_column: str, weights: tuple[int, ...],
                most_epochs: int) -> DataFrame:
    """A row per source: its budget, its whole epochs, and the key where the last one ends."""
    keyed = _keyed(documents, id_column)
    ranges = stored(keyed.groupBy("source", "key_range").agg(F.sum("words").alias("words")), "key-ranges")
    budgets = (source_budgets(ranges, weights, most_epochs)
               .withColumn("budget", F.round("target").cast("long"))
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("budget", "source_size")), F.lit(0)))
               .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size")))
    ends = F.sum("words").over(Window.partitionBy("source").orderBy("key_range"))
    last_ranges = stored(
        ranges.withColumn("range_start", ends - F.col("words")).join(
            budgets.withColumnRenamed("source", "owner"), F.col("source").eqNullSafe(F.col("owner")))
        .filter("range_start <= rest and rest < range_start + words").drop("owner", "words"), "last-ranges")
    # Rows with one key, such as repeated documents, are cut as one: each gives an equal part.
    last = (keyed.withColumnsRenamed({"source": "owner", "key_range": "own_range"})
            .join(broadcast_if_small(last_ranges),
                  F.col("source").eqNullSafe(F.col("owner")) & (F.col("own_range") == F.col("key_range")))
            .groupBy("source", "source_size", "target", "epochs", "rest", "range_start", "key")
            .agg(F.sum("words").alias("words"), F.count("*").alias("rows")))
    start = F.col("range_start") - F.col("words") + F.sum("words").over(
        Window.partitionBy("source").orderBy("key"))
    cut = (last.withColumn("start", start).filter("start <= rest and rest < start + words")
           .select("source", F.col("key").alias("last_key"),
                   F.floor((F.col("rest") - F.col("start")) / F.col("rows")).alias("last_words")))
    return stored(budgets.join(cut.withColumnRenamed("source", "owner"),
                               F.col("source").eqNullSafe(F.col("owner")), "left").drop("owner"), "mixing-plan")


def _keyed(documents: DataFrame, id_column: str) -> DataFrame:
    key = F.xxhash64(F.col(id_column).cast("string"))
    return documents.select("source", key.alias("key"), F.shiftrightunsigned(key, 64 - KEY_BITS).alias("key_range"),
                            word_count().alias("words"))


def allocate(documents: DataFrame, id_column: str = "doc_id", weights: tuple[int, ...] = WEIGHTS,
             most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target``, ``copies`` and ``last_words``.

    The mix takes a document ``copies`` times whole and, at the end of its source's
    budget, once more its first ``last_words`` words.  A null text has no words.  A
    source without words gives nothing.  The same rows give the same mix.
    """
    plan = mixing_plan(documents, id_column, weights, most_epochs).withColumnRenamed("source", "plan_source")
    key = F.xxhash64(F.col(id_column).cast("string"))
    place = F.struct(F.shiftrightunsigned(key, 64 - KEY_BITS), key)
    last = F.struct(F.shiftrightunsigned("last_key", 64 - KEY_BITS), F.col("last_key"))
    again = F.coalesce((place < last).cast("long"), F.lit(0))
    rows = documents.select(F.struct("*").alias("document"), F.col("source"),
                            F.col(id_column), F.col("text"), word_count().alias("size"))
    return rows.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "document", "size", "source_size", "target", (F.col("epochs") + again).alias("copies"),
        F.when(key == F.col("last_key"), F.col("last_words")).otherwise(0).alias("last_words"))


def mix(documents: DataFrame, id_column: str = "doc_id", weights: tuple[int, ...] = WEIGHTS,
        most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """The mixed corpus: documents repeated as often as their source's budget says.

    The document at the end of a budget comes once more with only its first words.
    All columns are kept; ``n_chars``, where there is one, follows a shortened text.
    """
    shares = allocate(documents, id_column, weights, most_epochs)
    whole = shares.where("copies > 0").select(
        "document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
    shortened = F.pandas_udf(_first_words, "string")("document.text", "last_words").alias("text")
    ends = shares.where("last_words > 0").select(*(
        shortened if name == "text" else F.col("document").getField(name).alias(name) for name in documents.columns))
    if "n_chars" in ends.columns:
        ends = ends.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return whole.unionByName(ends)


def _first_words(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, counts in batches:
        yield pd.Series([text[:[m.end() for m in re.finditer(WORDS, text)][count - 1]]
                         for text, count in zip(texts, counts)])
