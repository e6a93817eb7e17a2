"""Find personal data in texts: known forms by pattern, further identifiers by context.

The context part is bootstrapped.  Entities of the known forms are seeds.  The two
words before a seed make a lexical pattern ("card number", "call me").  Patterns and
the numbers they precede form a graph.  A number that no known form matches speaks
against a pattern as far as it also stands where nothing personal was found.  Numbers
that confident patterns precede are reported, and are seeds of the next round.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.spans import Span, digest, joined, overlaps
from adpulse.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
CONTEXT = "context"

LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match that starts inside a run of digits could also start at the run's first digit.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Numbers that may identify a person: six or more digits, perhaps grouped or with a short prefix.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9])[A-Z]{0,3}[0-9](?:[\x20.-]?[0-9]){5,}(?![A-Za-z0-9])")
WORD = re.compile(r"[^\W\d_]+")
#: Characters before an identifier in which its two context words are looked for.
CONTEXT_WINDOW = 80
#: How much an unknown identifier speaks against a pattern when nothing else is known about it.
LEAST_DOUBT = 0.1

FORMS = ("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
         "places array<struct<kind: string, start: int, end: int>>, "
         "candidates array<struct<pattern: string, instance: string, start: int, end: int, seed: boolean>>")


def emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_END.fullmatch(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_forms(text: str) -> list[Span]:
    """Mail and network addresses, card and phone numbers, by kind and then start."""
    found = emails(text)
    if re.search("[0-9]", text):
        found += [("ip", m.start(), m.end()) for m in IP.finditer(text)
                  if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", m.start(), m.end()))
        found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text)
                  if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def context_pattern(text: str, start: int) -> str | None:
    """The two words before ``start``, in lower case; None if there are fewer."""
    words = WORD.findall(text[max(0, start - CONTEXT_WINDOW):start])
    return " ".join(words[-2:]).lower() if len(words) > 1 else None


def in_context(text: str, base: list[Span]) -> list[tuple]:
    """Seeds and other identifiers, each with the pattern before it."""
    places = [(a, b, True) for _, a, b in base]
    if re.search("[0-9]", text):
        places += [(m.start(), m.end(), False) for m in IDENTIFIER.finditer(text)
                   if not overlaps(m.start(), m.end(), base)]
    return [(pattern, text[a:b], a, b, seed) for a, b, seed in places
            if (pattern := context_pattern(text, a))]


def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            base = known_forms(text)
            counts = [sum(kind == span[0] for span in base) for kind in KINDS]
            rows.append((*counts, digest(joined(base)),
                         [{"kind": k, "start": a, "end": b} for k, a, b in base],
                         [dict(zip(("pattern", "instance", "start", "end", "seed"), c))
                          for c in in_context(text, base)]))
        yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256",
                                          "places", "candidates"])


def confident_patterns(candidates: DataFrame, rounds: int = 3, min_seeds: int = 3,
                       min_score: float = 0.8) -> DataFrame:
    """Patterns (column ``pattern``) that nearly always stand before personal data.

    ``candidates`` has pattern, instance and seed.  Repeats of an instance in one
    pattern count once, so that copied texts give no extra weight.  A pattern needs
    ``min_seeds`` different known instances and a score of ``min_score``: their share,
    where each other instance counts by how doubtful it is.  What confident patterns
    precede is known in the next round and can lead to new patterns.
    """
    edges = stored(candidates.groupBy("pattern", "instance").agg(F.max("seed").alias("known")), "pattern-graph")
    contexts = edges.filter("not known").groupBy("instance").agg(F.count("*").alias("contexts"))
    marked, found = edges, 0
    for number in range(rounds):
        seeded = marked.filter("known").groupBy("pattern").agg(F.count("*").alias("right")).filter(
            F.col("right") >= min_seeds)
        others = marked.filter("not known").join(seeded.select("pattern"), "pattern")
        doubts = (others.groupBy("instance").agg(F.count("*").alias("seeded")).join(contexts, "instance")
                  .select("instance", F.greatest(F.lit(LEAST_DOUBT), 1 - F.col("seeded") / F.col("contexts")).alias("doubt")))
        wrong = others.join(doubts, "instance").groupBy("pattern").agg(F.sum("doubt").alias("wrong"))
        patterns = stored(seeded.join(wrong, "pattern", "left").filter(
            F.col("right") >= min_score * (F.col("right") + F.coalesce("wrong", F.lit(0.0)))).select("pattern"),
            "confident-patterns")
        before, found = found, patterns.count()
        if found == before or number == rounds - 1:
            break
        promoted = edges.filter("not known").join(patterns, "pattern").select("instance").distinct()
        marked = stored(edges.join(promoted.withColumn("promoted", F.lit(True)), "instance", "left").select(
            "pattern", "instance", (F.col("known") | F.col("promoted").isNotNull()).alias("known")), "pattern-graph")
    return patterns


def find_personal_data(documents: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Every document's id with its personal data; a null text counts as empty and has none.

    ``places`` lists the spans in code points, end exclusive: known forms by kind and
    start, then identifiers found by context; ``spans`` is the same list as text.
    Ids should be unique: rows that share an id also share their context spans.
    """
    scanned = stored(documents.select(F.col(id_column).alias("doc_id"), F.pandas_udf(scan, FORMS)(
        F.coalesce(text_column, F.lit(""))).alias("found")).select("doc_id", "found.*"), "personal-data")
    candidates = scanned.select("doc_id", F.explode("candidates").alias("c")).select("doc_id", "c.*")
    more = (candidates.filter("not seed").join(confident_patterns(candidates), "pattern")
            .select("doc_id", F.struct(F.lit(CONTEXT).alias("kind"), "start", "end").alias("place"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("place")).alias("more")))
    places = F.when(F.col("more").isNull(), F.col("places")).otherwise(F.concat("places", "more"))
    written = F.transform("places", lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"]))
    return (scanned.join(more.withColumnRenamed("doc_id", "owner"), F.col("doc_id").eqNullSafe(F.col("owner")), "left")
            .select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", places.alias("places"))
            .withColumn("spans", F.array_join(written, ",")))
