"""The distributed Merkle tree against one built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.llm import corpus_queries, dataset_manifest


def plain_digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return plain_digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The top digest and every node's siblings on the way there."""
    siblings, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_spans = [], []
        for first in range(0, len(nodes), 16):
            run = nodes[first:first + 16]
            for at in range(len(run)):
                for leaf in spans[first + at]:
                    siblings[leaf] += [(run[:at], run[at + 1:])]
            above.append(plain_digest(*run))
            above_spans.append([leaf for span in spans[first:first + 16] for leaf in span])
        nodes, spans = above, above_spans
    return nodes[0], siblings


def plain_manifest(leaves):
    """``{(group, key): (leaf, subroot, root, siblings)}`` of ``(group, key, leaf)`` rows."""
    groups = defaultdict(list)
    for group, key, leaf in leaves:
        groups[group].append((key is not None, key or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, above = plain_tree([top for top, _ in trees])
    return sorted((leaf, top, root, plain_digest(*(d for b, a in [*path, *upper] for d in [*b, *a])))
                  for g, (top, paths), upper in zip(order, trees, above)
                  for (*_, leaf), path in zip(sorted(groups[g]), paths))


def found_manifest(proved):
    rows = proved.select("leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof")).collect()
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16, 17, 1], [5000, 3, 4096, 4097, 300]])
def test_trees_of_any_size_match_a_plain_tree(spark, sizes):
    leaves = [(None if g == 1 else f"s{g}", i * 3 % size, plain_digest(f"{g} {i}"))
              for g, size in enumerate(sizes) for i in range(size)]
    table = spark.createDataFrame(leaves, "source string, doc_id long, leaf string").repartition(3)
    proved = dataset_manifest.prove(table)
    assert found_manifest(proved) == plain_manifest(leaves)
    checked = dataset_manifest.check_proofs(proved, "leaf")
    assert checked.filter("verified").count() == len(leaves)
    assert checked.filter(F.col("root") != F.col("folded_root")).count() == 0


def test_many_groups_and_odd_rows(spark):
    # Repeated keys, null keys and groups, and columns named like the operator's own.
    leaves = [(None if i % 7 == 0 else f"é{i % 900}", None if i % 11 == 0 else i // 2, plain_digest(str(i % 5000)))
              for i in range(9000)]
    table = spark.createDataFrame(leaves, "source string, doc_id long, leaf string").select(
        "*", F.lit("x").alias("root"), F.lit(1).alias("tree"), F.lit(2).alias("number"), F.lit(3).alias("block"))
    proved = dataset_manifest.prove(table)
    assert proved.columns == ["source", "doc_id", "leaf", "tree", "number", "block", "subroot", "root", "proof"]
    assert found_manifest(proved) == plain_manifest(leaves)
    assert dataset_manifest.prove(table.limit(0)).count() == 0


def test_changed_documents_fail_their_proof(spark, documents, tmp_path):
    rows = [(i, None if i % 9 == 0 else f"Text Ä {i}" if i % 2 else f"lower case {i}", f"s{i % 3}" if i % 8 else None)
            for i in range(200)] + [(300, "", "s1"), (301, "A" * 100_000, "s1")]
    documents(rows).withColumn("leaf", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in corpus_queries.dataset_proofs(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    import zlib
    for doc_id, text, source in rows:
        row = found[doc_id]
        changed = text and zlib.crc32(str(doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in text)
        assert row["leaf"] == plain_leaf(doc_id, source, "en", None if text is None else len(text), text)
        assert row["verified"] == (row["folded_root"] == row["root"]) == (not changed)
