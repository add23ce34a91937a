"""Comparisons within groups of any size, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, group: str, item: str, block_rows: int) -> DataFrame:
    """Deal the rows of each group of two or more into pairs of blocks.

    A group of up to ``block_rows`` rows is one block. A larger one is cut by hash into
    several; every pair of blocks then becomes a unit of work of its own, with both
    blocks' rows, so any two rows of a group meet in exactly one unit (rows of the same
    block in the unit of that block alone) and no task holds a whole large group. Adds
    ``unit`` (BIGINT) and ``side``: 0 or 1 in a unit of two blocks, 2 in a single block.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    n = F.ceil(F.col("_n") / block_rows).cast("int")
    own = F.pmod(F.xxhash64(item, F.lit(7)), n).cast("int")
    dealt = rows.join(sizes, group).withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), n - 1)))
    return dealt.select(
        *rows.columns,
        F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("unit"),
        F.when(F.col("_own") == F.col("_other"), 2).when(F.col("_own") < F.col("_other"), 0).otherwise(1)
        .cast("int").alias("side"))


def map_units(rows: DataFrame, work: Callable[[pa.Table], Iterator[pa.RecordBatch] | list], schema: str) -> DataFrame:
    """Call ``work`` with all rows of each ``unit``; it returns record batches of ``schema``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            units = batch.column("unit").to_numpy()
            cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if held and held[-1].column("unit")[0].as_py() != units[a]:
                    yield from work(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
        if held:
            yield from work(pa.Table.from_batches(held))

    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, schema)


def side_pairs(side: np.ndarray) -> np.ndarray:
    """Which rows of a unit are compared: each with the later ones of a block, or with the other block's."""
    if (side == 2).any():
        return np.triu(np.ones((len(side), len(side)), dtype=bool), 1)
    return (side[:, None] == 0) & (side[None, :] == 1)


def least_connected(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of a unit the smallest id connected to it, given the positions of linked rows (both ways)."""
    least, before = ids.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
    return least
