"""Groups of linked rows: connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkstore.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its smallest node.

    ``edges`` has two BIGINT columns ``a`` and ``b``. Each round first links every
    node's larger neighbours to its smallest one, then does the same for the smaller
    neighbours, until only stars around the smallest nodes are left. The number of
    rounds grows with the logarithm of the longest path. A node's neighbours are only
    aggregated and joined, never gathered, so a node may have any number of them.
    Null ends and loops are ignored; no edges give no rows.
    """
    links = scratch.write(_down(edges.select("a", "b")), f"{name}-0")
    state, step = _state(links), 0
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _down(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = scratch.write(_down(small.select("e.a", "e.b")), f"{name}-{step + 1}")
        scratch.drop(f"{name}-{step}")
        before, state, step = state, _state(links), step + 1
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the edges: unchanged once the rounds change nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
