"""Small helpers for text spans: class filters and the written form of span lists."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def class_table(characters: bytes) -> bytes:
    """A ``bytes.translate`` table that maps ``characters`` to ``x`` and all else to a space."""
    return bytes(120 if code in characters else 32 for code in range(256))


def has_run(text: bytes, table: bytes, length: int) -> bool:
    """Whether ``text`` holds ``length`` characters of the table's class in a row."""
    return b"x" * length in text.translate(table)


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined in the given order."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(start < b and a < end for _, a, b in spans)
