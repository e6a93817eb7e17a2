"""Find credentials in texts: known forms by pattern, random strings by token efficiency.

A subword vocabulary spends few tokens on words and identifiers but many on random
characters, so a long run with few characters per token is likely to be a key.  Where a
run as a whole is readable, such as a path, its parts are looked at too.
Digests and identifiers (hexadecimal strings, UUIDs, plain numbers) are random too
and are left out, unless one of the known forms marks them as a credential.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.spans import Span, class_table, digest, has_run, joined, overlaps
from adpulse.llm.vocabularies import byte_bpe_in

#: Kinds of span, in the order that breaks ties between spans with one start.
BASE_KINDS = ("assign", "access", "hex")
RANDOM = "random"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Runs that are random but known: digests and hexadecimal ids, UUIDs, numbers.
KNOWN = re.compile(r"(0x)?[0-9a-fA-F]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_=-]+")
#: Parts of a run between separators; a UUID is one part.
PART = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9+])|[A-Za-z0-9+]+")
#: From this length on, a known part is a digest or an id and not a piece of a key.
KNOWN_PART = 16
LETTER, DIGIT, SEPARATOR = re.compile("[A-Za-z]"), re.compile("[0-9]"), re.compile("[+/_=-]")

HEX_BYTES = class_table(b"0123456789abcdef")
RUN_BYTES = class_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")

#: Random base64 has about 1.4 characters a token, words and identifiers 2.5 and more.
MAX_CHARS_PER_TOKEN = 2.0

RESULT = ("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
          "places array<struct<kind: string, start: int, end: int>>")


def known_forms(text: str) -> list[Span]:
    """Assignments, access ids and long hexadecimal runs, by start and then kind."""
    found: list[Span] = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if has_run(text.encode(), HEX_BYTES, 24):
        found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], BASE_KINDS.index(span[0])))


def looks_random(run: str, encoding, max_chars_per_token: float) -> bool:
    """Whether the vocabulary can't shorten the run; initials in a row (a-b-c) don't count."""
    if KNOWN.fullmatch(run) or not LETTER.search(run):
        return False
    if not DIGIT.search(run) and 8 * len(SEPARATOR.findall(run)) > len(run):
        return False
    return len(run) < max_chars_per_token * len(encoding.encode_ordinary(run))


def random_parts(run: str, encoding, max_chars_per_token: float) -> Iterator[tuple[int, int]]:
    """Where neighbouring parts of a readable run make up 20 or more random characters."""
    start = end = None
    for part in [*PART.finditer(run), None]:
        if part and not (len(part[0]) >= KNOWN_PART and KNOWN.fullmatch(part[0])) and (
                len(part[0]) < max_chars_per_token * len(encoding.encode_ordinary(part[0]))):
            start, end = part.start() if start is None else start, part.end()
            continue
        if start is not None:
            while run[end:end + 1] == "=":
                end += 1
            if end - start >= 20 and looks_random(run[start:end], encoding, max_chars_per_token):
                yield start, end
        start = None


def random_runs(text: str, encoding, max_chars_per_token: float) -> list[Span]:
    """Runs of 20 or more key characters, or parts of them, that the vocabulary can't shorten."""
    if not has_run(text.encode(), RUN_BYTES, 20):
        return []
    found = []
    for m in RUN.finditer(text):
        if looks_random(m[0], encoding, max_chars_per_token):
            found.append((RANDOM, m.start(), m.end()))
        elif not KNOWN.fullmatch(m[0]):
            found += [(RANDOM, m.start() + a, m.start() + b)
                      for a, b in random_parts(m[0], encoding, max_chars_per_token)]
    return found


def find_secrets(documents: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text",
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """Every document's id with its secrets; a null text counts as empty and has none.

    ``places`` lists the spans in code points, end exclusive; ``spans`` is the same
    list as text; ``base_sha256`` covers only the known forms, so that it stays the
    same when the vocabulary changes.  Random runs that overlap a known form are
    not listed twice.  Rows come out one for one, whatever other columns there are.
    """
    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = byte_bpe_in(vocabulary)
        for texts in batches:
            rows = []
            for text in texts:
                base = known_forms(text)
                more = [s for s in random_runs(text, encoding, max_chars_per_token)
                        if not overlaps(s[1], s[2], base)]
                spans = sorted(base + more, key=lambda s: s[1]) if more else base
                counts = [sum(kind == span[0] for span in base) for kind in BASE_KINDS]
                rows.append((*counts, digest(joined(base)), joined(spans),
                             [{"kind": k, "start": a, "end": b} for k, a, b in spans]))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256",
                                              "spans", "places"])

    return documents.select(F.col(id_column).alias("doc_id"),
                            scan(F.coalesce(text_column, F.lit(""))).alias("found")).select(
        "doc_id", "found.*")


def mask_secrets(documents: DataFrame, vocabulary: str | None = None,
                 text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every found secret replaced by ``mask``; all else is kept.

    Overlapping spans become one mask.  A null text stays null.  ``n_chars``, where
    there is one, follows a changed text.
    """
    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = byte_bpe_in(vocabulary)
        for texts in batches:
            yield pa.array((None if text is None else without(text, encoding)
                            for text in map(pa.StringScalar.as_py, texts)), pa.string())

    def without(text: str, encoding) -> str:
        spans = known_forms(text) + random_runs(text, encoding, MAX_CHARS_PER_TOKEN)
        parts, at = [], 0
        for _, start, end in sorted(spans, key=lambda span: span[1:]):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if spans else text

    after = masked(text_column)
    if "n_chars" not in documents.columns:
        return documents.withColumn(text_column, after)
    length = F.when(F.col(text_column).eqNullSafe(after), F.col("n_chars")).otherwise(F.length(after))
    return documents.withColumns(
        {text_column: after, "n_chars": length.cast(documents.schema["n_chars"].dataType)})
