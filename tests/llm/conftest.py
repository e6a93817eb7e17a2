"""Small document tables made up for the tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from ``{doc_id: text}`` or from ``(doc_id, text, source)`` rows."""
    def build(rows):
        if isinstance(rows, dict):
            rows = [(i, text, "src0") for i, text in rows.items()]
        rows = [(i, text, "en", source, None if text is None else len(text)) for i, text, source in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return build
