"""Merkle manifests: one digest that stands for a whole table, with proofs for single rows.

Every row's digest is a leaf of its group's tree; up to eight neighbours form a node, and
the groups' roots form one more tree. Trees are built in parallel by aligned blocks of
leaves. A block appends its nodes to a log in the order in which they are completed, each
after everything below it. So a node's place in the log follows from the sizes of the
subtrees before it, and proofs are read from the log without any pointers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darkstore.llm.scratch import Scratch

FAN = 8
LEVELS = 3  #: a block's tree has so many levels above its leaves
BLOCK = FAN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_HEX = 64  # length of a digest as text
_NODE = "tree bigint, size bigint, block bigint, nodes binary"


@dataclass(frozen=True)
class Manifest:
    """``entries`` has a row per leaf: ``id``, ``leaf``, and its ``number`` among the ``size`` leaves of its ``tree``.

    ``logs`` holds the blocks of each tier, from the leaves up. ``groups`` is the same for
    the tree over the groups' roots, whose ids are the groups' trees; it has no groups.
    """

    entries: DataFrame
    logs: list[DataFrame]
    groups: Manifest | None
    root: str | None  #: None for an empty table


def record_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row: per field its length in bytes, a colon and its value, or ``-`` for null."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, group_column: str = "lang",
                   id_column: str = "doc_id") -> Manifest:
    """Build the manifest of a table, written to the shared folder.

    A group's leaves are ordered by id, those of rows repeated under one id by digest; the
    groups are ordered by name. Nulls come first in both. Every row has a leaf of its own.
    """
    scratch = Scratch(docs.sparkSession, "manifest")
    leaves = docs.select(F.col(group_column).alias("group"), F.col(id_column).alias("id"), record_digest(fields).alias("leaf"))
    entries = _numbered(leaves, scratch, "rows")
    logs = _grow(entries, scratch, "rows")
    roots = _roots(logs).select(F.lit(0).alias("group"), F.col("tree").alias("id"), "leaf")
    tops = _numbered(roots, scratch, "groups")
    top_logs = _grow(tops, scratch, "groups")
    root = _roots(top_logs).first()
    return Manifest(entries, logs, Manifest(tops, top_logs, None, root and root.leaf), root and root.leaf)


def _numbered(leaves: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Number the leaves of each group in order, without bringing a group together.

    Rows are sorted over all tasks; a row's number is its place in its task's part and the
    sizes of the parts before. A group's ``tree`` is the number of its first row.
    """
    order = ["group", "id", "leaf", "copy"]
    written = scratch.write(leaves, f"{name}-leaves").withColumn("copy", F.monotonically_increasing_id())
    placed = scratch.write(written.repartitionByRange(*order).sortWithinPartitions(*order)
                           .select("group", "id", "leaf", F.monotonically_increasing_id().alias("place")), f"{name}-sorted")
    scratch.drop(f"{name}-leaves")
    part = F.shiftright("place", 33)
    # One row per task that wrote a part.
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.shiftleft("part", 33)).alias("shift"))
    counted = placed.join(F.broadcast(parts), part == F.col("part")).withColumn("at", F.col("place") + F.col("shift"))
    groups = counted.groupBy(F.col("group").alias("of")).agg(F.min("at").alias("tree"), F.count("*").alias("size"))
    numbered = counted.join(groups, F.col("group").eqNullSafe(F.col("of"))) \
        .select("id", "leaf", "tree", "size", (F.col("at") - F.col("tree")).alias("number"))
    return scratch.write(numbered, f"{name}-entries")


def _grow(entries: DataFrame, scratch: Scratch, name: str) -> list[DataFrame]:
    """The blocks' logs, tier by tier, until every tree has one root."""
    logs, nodes = [], entries.select("tree", "size", "number", "leaf")
    while not logs or not nodes.isEmpty():
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("number") / BLOCK).alias("block")).applyInArrow(_log, _NODE)
        logs.append(scratch.write(blocks, f"{name}-log-{len(logs)}"))
        nodes = logs[-1].where(F.col("size") > BLOCK) \
            .select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("number"), _last().alias("leaf"))
    return logs


def _last() -> Column:
    """A block's root is the last node of its log."""
    return F.substring("nodes", -_HEX, _HEX).cast("string")


def _roots(logs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, logs).where(F.col("size") <= BLOCK).select("tree", _last().alias("leaf"))


def _digest(text: bytes) -> bytes:
    return sha256(text).hexdigest().encode()


def _shape(size: int, block: int) -> tuple[int, int]:
    """Leaves of a block, and the levels above them. A tree of one block ends with its root."""
    if size > BLOCK:
        return min(BLOCK, size - block * BLOCK), LEVELS
    return size, next(h for h in range(LEVELS + 1) if FAN ** h >= size)


def append_nodes(leaves: list[bytes], levels: int) -> list[bytes]:
    """All nodes over the leaves in the order of their completion."""
    log: list[bytes] = []
    runs: list[list[bytes]] = [[] for _ in range(levels + 1)]

    def add(level: int, node: bytes) -> None:
        log.append(node)
        runs[level].append(node)
        if len(runs[level]) == FAN and level < levels:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        add(level + 1, _digest(b"".join(run)))

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if runs[level]:
            close(level)
    return log


def log_place(level: int, number: int, leaves: int, levels: int) -> int:
    """Place in the log of the ``number``-th node of a level: all that is completed before it."""
    end = min((number + 1) * FAN ** level, leaves)
    below = sum(-(-end // FAN ** k) for k in range(level + 1))
    return below - 1 + sum(number // FAN ** (k - level) for k in range(level + 1, levels + 1))


def _log(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    tree, size, block = (k.as_py() for k in key)
    leaves = table.take(np.argsort(table["number"].to_numpy()))["leaf"].to_pylist()
    nodes = append_nodes([x.encode() for x in leaves], _shape(size, block)[1])
    return pa.table({"tree": [tree], "size": [size], "block": [block], "nodes": [b"".join(nodes)]})


def _proofs(size: int, block: int, nodes: bytes) -> Callable[[int], list[bytes]]:
    """For a leaf of the block: what stands left and right of it, and of each node above it, in its run."""
    leaves, levels = _shape(size, block)
    runs: dict[tuple[int, int], bytes] = {}

    def run(level: int, first: int) -> bytes:
        if (level, first) not in runs:
            numbers = range(first, min(first + FAN, -(-leaves // FAN ** level)))
            places = [_HEX * log_place(level, n, leaves, levels) for n in numbers]
            runs[level, first] = b"".join(nodes[p:p + _HEX] for p in places)
        return runs[level, first]

    def proof(number: int) -> list[bytes]:
        path = []
        for level in range(levels):
            slot = number % FAN
            whole = run(level, number - slot)
            path += [whole[:_HEX * slot], whole[_HEX * (slot + 1):]]
            number //= FAN
        return path

    return proof


def _with_paths(logs: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The lowest blocks, each with the proof of its root; ``outer`` has that of each tree's root, and what belongs to the tree."""
    above = None
    for log in reversed(logs):
        placed = log.where(F.col("size") <= BLOCK).join(outer, "tree")
        if above is not None:
            placed = placed.unionByName(log.where(F.col("size") > BLOCK).join(above, ["tree", "block"]))
        above = placed.mapInArrow(_leaf_paths, "tree bigint, block bigint, subroot string, path array<binary>")
    return placed


def _leaf_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per leaf of a block, its proof up to the root of all."""
    for batch in batches:
        for row in batch.to_pylist():
            proof = _proofs(row["size"], row["block"], row["nodes"])
            n = _shape(row["size"], row["block"])[0]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["tree"]] * n, pa.int64()), pa.array(row["block"] * BLOCK + np.arange(n)), pa.array([row["subroot"]] * n, pa.string()),
                pa.array([proof(i) + row["path"] for i in range(n)], pa.list_(pa.binary()))], names=["tree", "block", "subroot", "path"])


_CHECKED = "subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def verify(manifest: Manifest, docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_column: str = "doc_id") -> DataFrame:
    """Check the present rows of a table against its manifest: one row per leaf.

    The root is computed again (``folded_root``) from the present row with the leaf's id
    and the digests beside its path; the row is ``verified`` if that gives the manifest's
    root. ``proof_sha256`` is the digest of those on the path, and ``subroot`` the root of
    the leaf's group. Of several present rows with the id, one equal to the leaf counts,
    else the one with the smallest digest. Without any, ``folded_root`` is null. Rows that
    the manifest doesn't know are not reported. An empty manifest gives no rows.
    """
    kind = manifest.entries.schema["id"].dataType.simpleString()
    if manifest.root is None:
        return manifest.entries.select(F.col("id").alias(id_column), "leaf").withColumns({
            c.split()[0]: F.lit(None).cast(c.split()[1]) for c in _CHECKED.split(", ")})
    names = manifest.groups.entries.select(F.col("id").alias("tree"), F.floor(F.col("number") / BLOCK).alias("block"),
                                           (F.col("number") % BLOCK).alias("number"), F.col("leaf").alias("subroot"))
    tops = _with_paths(manifest.groups.logs, manifest.groups.entries.select("tree").distinct()
                       .select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast("array<binary>").alias("path")))
    outer = tops.mapInArrow(_leaf_paths, "tree bigint, block bigint, subroot string, path array<binary>").select("block", "path")
    outer = names.select("tree", "subroot", (F.col("block") * BLOCK + F.col("number")).alias("block")).join(outer, "block").drop("block")
    blocks = _with_paths(manifest.logs, outer)

    # Written, as both joins read it and its digests take a pass over all texts.
    now = Scratch(docs.sparkSession, "manifest-check").write(docs.select(F.col(id_column).alias("now_id"), record_digest(fields).alias("now")), "now")
    same = now.distinct().withColumn("same", F.lit(True))
    other = now.groupBy("now_id").agg(F.min("now").alias("other"))
    entries = manifest.entries.join(same, F.col("id").eqNullSafe(F.col("now_id")) & (F.col("leaf") == F.col("now")), "left") \
        .drop("now_id", "now").join(other, F.col("id").eqNullSafe(F.col("now_id")), "left") \
        .select("id", "leaf", "tree", F.floor(F.col("number") / BLOCK).alias("block"), (F.col("number") % BLOCK).alias("number"),
                F.when(F.col("same"), F.col("leaf")).otherwise(F.col("other")).alias("now"))
    root = manifest.root
    return entries.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")) \
        .applyInArrow(lambda rows, block: _checked(rows, block, root), f"id {kind}, leaf string, {_CHECKED}") \
        .withColumnRenamed("id", id_column)


def _checked(rows: pa.Table, blocks: pa.Table, root: str) -> pa.Table:
    block = blocks.to_pylist()[0]
    proof, found = _proofs(block["size"], block["block"], block["nodes"]), []
    for number, now in zip(rows["number"].to_pylist(), rows["now"].to_pylist(), strict=True):
        path = proof(number) + block["path"]
        node = now and now.encode()
        for left, right in zip(path[::2], path[1::2], strict=True) if node else ():
            node = _digest(left + node + right)
        found.append((sha256(b"".join(path)).hexdigest(), node and node.decode()))
    digests, folded = zip(*found, strict=True)
    n = len(rows)
    return pa.table({
        "id": rows["id"], "leaf": rows["leaf"], "subroot": pa.array([block["subroot"]] * n, pa.string()), "root": pa.array([root] * n, pa.string()),
        "proof_sha256": pa.array(digests, pa.string()), "folded_root": pa.array(folded, pa.string()),
        "verified": pa.array([f == root for f in folded])})
