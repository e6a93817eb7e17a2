"""A Merkle tree over a dataset, with a proof for every row, by time-forward processing.

Every row becomes a leaf.  The leaves of a group (such as a source) form a tree whose
nodes join 16 consecutive nodes below; the groups' top digests form one more tree.

A node can be hashed once its children are, so digests travel forward in the order of
the nodes' labels: a priority queue hands each node what its children sent.  The queue
is Spark's sort between tiers of three levels, and a heap inside a tier, where a task
holds one block of 4,096 nodes at a time.  A second sweep in reverse order hands every
node the proof of its parent, to which it adds its own siblings.

A proof is a list of texts, two for each level: the siblings before and after the node.
"""

from __future__ import annotations

import hashlib
import heapq

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import broadcast_if_small, stored

FAN_OUT = 16
TIER_LEVELS = 3
BLOCK_NODES = FAN_OUT ** TIER_LEVELS


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values: ``-`` for null, else UTF-8 length, colon, value."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def levels_above(nodes: int) -> int:
    """Levels from ``nodes`` nodes up to a single one."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


def sweep_forward(digests: list[str], levels: int) -> list[list[str]]:
    """The digests of a block, level by level, from its lowest nodes up."""
    nodes: list[list[str]] = [[] for _ in range(levels + 1)]
    queue = [(0, number, value) for number, value in enumerate(digests)]
    children: list[str] = []
    while queue:
        level, number, value = heapq.heappop(queue)
        nodes[level].append(value)
        if level == levels:
            continue
        children.append(value)
        complete = number % FAN_OUT == FAN_OUT - 1
        if complete or not queue or queue[0][0] > level:
            heapq.heappush(queue, (level + 1, number // FAN_OUT, digest(*children)))
            children = []
    return nodes


def sweep_back(nodes: list[list[str]], above: list[str]) -> list[list[str]]:
    """The proof of every lowest node of a block, given the proof of the block's top node."""
    proofs = [above]
    for level in reversed(nodes[:-1]):
        proofs = [["".join(level[first:number]), "".join(level[number + 1:first + FAN_OUT]), *proofs[number // FAN_OUT]]
                  for first in range(0, len(level), FAN_OUT)
                  for number in range(first, min(first + FAN_OUT, len(level)))]
    return proofs


def root_from_proof(value: str, proof: list[str]) -> str:
    """The root that follows if the node's digest is ``value``."""
    for before, after in zip(proof[::2], proof[1::2]):
        value = digest(before, value, after)
    return value


def number_leaves(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``tree`` (groups from 0, null first), ``number`` (rows in a group from 0) and ``size``.

    ``leaves`` is a stored table.  Its rows are sorted in ranges, so a group of any size
    is dealt over many tasks; what is joined back is one row per group and range.
    """
    ranges = stored(leaves.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("place", 33)
    runs = ranges.groupBy(part.alias("part"), F.col(group).alias("run_of")).agg(
        F.count("*").alias("rows"), F.min("place").alias("first"))
    of_group = Window.partitionBy("run_of").orderBy("part")
    runs = runs.select("*", F.sum("rows").over(of_group).alias("upto"),
                       F.sum("rows").over(Window.partitionBy("run_of")).alias("size"),
                       (F.row_number().over(of_group) == 1).cast("long").alias("starts"))
    started = F.sum("starts").over(Window.partitionBy("part").orderBy("first"))
    runs = stored(runs.withColumn("started", started), "leaf-runs")
    # One row per range of the sort, however many rows or groups there are.
    earlier = runs.groupBy(F.col("part").alias("range")).agg(F.sum("starts").alias("starts")).select(
        "range", (F.sum("starts").over(Window.orderBy("range")) - F.col("starts")).alias("earlier"))
    runs = stored(runs.join(earlier, F.col("part") == F.col("range")).select(
        "part", "run_of", "size", (F.col("earlier") + F.col("started") - 1).alias("tree"),
        (F.col("upto") - F.col("rows") - F.col("first")).alias("shift")), "numbered-runs")
    return ranges.withColumn("own_part", part).join(
        broadcast_if_small(runs), (F.col("own_part") == F.col("part")) & F.col(group).eqNullSafe(F.col("run_of"))).select(
        *leaves.columns, "tree", (F.col("place") + F.col("shift")).alias("number"), "size")


def _levels_in_block(size: int) -> int:
    return min(TIER_LEVELS, levels_above(size))


def _block() -> Column:
    return F.floor(F.col("number") / BLOCK_NODES).alias("block")


NODE_COLUMNS = ["tree", "number", "size", "digest"]


def _send_up(key: tuple, block: pa.Table) -> pa.Table:
    """The top node of one block."""
    tree, number = (part.as_py() for part in key)
    size = block["size"][0].as_py()
    nodes = sweep_forward(block.sort_by("number")["digest"].to_pylist(), _levels_in_block(size))
    return pa.table({"tree": [tree], "number": [number], "size": [size], "digest": nodes[-1]})


def _send_down(block: pa.Table, top: pa.Table) -> pa.Table:
    """The nodes of one block with their proofs, given that of its top node."""
    block = block.sort_by("number")
    nodes = sweep_forward(block["digest"].to_pylist(), _levels_in_block(block["size"][0].as_py()))
    proofs = sweep_back(nodes, top["proof"][0].as_py())
    for name in ("subroot", "root"):
        block = block.append_column(name, pa.array([top[name][0].as_py()] * len(proofs), pa.string()))
    return block.append_column("proof", pa.array(proofs, pa.list_(pa.string())))


class Forest:
    """Trees over a stored table of nodes: ``tree``, ``number``, ``size`` (of the tree) and ``digest``.

    ``tops`` holds each tree's top ``digest``.
    """

    def __init__(self, nodes: DataFrame):
        self.tiers, self.tops = [], None
        while True:
            tops = stored(nodes.groupBy("tree", _block()).applyInArrow(
                _send_up, "tree long, number long, size long, digest string"), "manifest-nodes")
            done = tops.filter(F.col("size") <= BLOCK_NODES).select("tree", "digest")
            self.tiers.append((nodes, done))
            self.tops = done if self.tops is None else self.tops.unionByName(done)
            nodes = tops.filter(F.col("size") > BLOCK_NODES).withColumn(
                "size", F.ceil(F.col("size") / BLOCK_NODES))
            if nodes.isEmpty():
                break

    def proofs(self, of_tops: DataFrame) -> DataFrame:
        """The lowest nodes with ``subroot``, ``root`` and ``proof``, which ``of_tops`` has for each tree's top."""
        found = None
        for nodes, done in reversed(self.tiers):
            known = of_tops.join(done, "tree", "left_semi").select(
                "tree", F.lit(0).cast("long").alias("block"), "subroot", "root", "proof")
            if found is not None:
                known = known.unionByName(found.select("tree", F.col("number").alias("block"), "subroot", "root", "proof"))
            kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in nodes.schema)
            found = nodes.groupBy("tree", _block()).cogroup(known.groupBy("tree", "block")).applyInArrow(
                _send_down, f"{kinds}, subroot string, root string, proof array<string>")
        return found


def prove(leaves: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """Rows that have a ``leaf`` digest, with ``subroot``, ``root`` and ``proof``.

    In a group, leaves stand in the order of the column ``order``, ties in the order of
    their digests; nulls come first and form a group of their own.  Columns that already
    have one of the new names are replaced.  An empty table gives an empty result.
    """
    row = F.struct(*(column for column in leaves.columns if column not in ("subroot", "root", "proof")))
    rows = stored(leaves.select(F.col(group).alias("owner"), F.col(order).alias("key"),
                                F.col("leaf").alias("digest"), row.alias("row")), "leaves")
    trees = Forest(stored(number_leaves(rows, "owner", ["key", "digest"]).select(*NODE_COLUMNS, "row"), "numbered-leaves"))
    count = trees.tops.count()
    whole = Forest(trees.tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("number"),
                                     F.lit(count).cast("long").alias("size"), "digest"))
    root = whole.tops.select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                             F.array().cast("array<string>").alias("proof"))
    subroots = stored(whole.proofs(root).select(F.col("number").alias("tree"), F.col("digest").alias("subroot"),
                                                "root", "proof"), "subroots")
    return trees.proofs(subroots).select("row.*", "subroot", "root", "proof")


def _folded_roots(digests: pd.Series, proofs: pd.Series) -> pd.Series:
    return pd.Series([None if value is None else root_from_proof(value, list(proof))
                      for value, proof in zip(digests, proofs)], dtype=object)


def check_proofs(proved: DataFrame, present: str) -> DataFrame:
    """Add ``folded_root``, which follows from the digest in column ``present``, and whether it is the root."""
    folded = F.pandas_udf(_folded_roots, "string")(present, "proof")
    return proved.withColumn("folded_root", folded).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
