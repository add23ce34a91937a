"""Benchmark passages in documents, by SimHash over item-sized windows.

A window of a document, as long as a benchmark item, is reduced to a 64-bit SimHash of
its word shingles. Items whose fingerprints lie within a Hamming radius are found with
a multi-index: cut into equal blocks, two fingerprints within the radius must nearly
agree in one of them, so looking up each block misses none. Candidates are then
compared exactly by weighted shingle similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.words import blocks

# Punctuation separates words, so quoting or re-punctuating a passage doesn't hide it.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32


@dataclass(frozen=True)
class Settings:
    """At similarity 0.75, fingerprints differ in 11 of 64 bits on average (standard deviation 3)."""

    shingle_words: int = 5
    similarity: float = 0.75
    radius: int = 23
    index_blocks: int = 8  #: of 8 bits each
    pass_bytes: int = 4 << 20  #: text of the items that one pass over the documents searches for

    @property
    def block_radius(self) -> int:
        return self.radius // self.index_blocks


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per document and benchmark item found in it, for the best window.

    Columns: ``doc_id``, ``item_id``, ``similarity``, ``start_word``, ``passage`` (the
    document's own text). Words are runs of letters and digits without regard to A-Z case.
    Clean documents, null and empty texts give no rows, and neither do items of fewer
    than ``shingle_words`` words, which any text may hold by chance. Repeated items are
    reported once per item id; an empty benchmark or document table gives no rows.
    A benchmark larger than ``pass_bytes`` is searched for in several passes, so what
    each task holds of it is bounded.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("binary").alias("text")) \
        .where("text is not null")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, ceil(size / settings.pass_bytes))
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).distinct().orderBy("item_id", "text")
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(part.toArrow(), settings))
        rows = docs.mapInArrow(lambda b, index=index: _search(b, index.value), _MATCHES)
        found = rows if found is None else found.union(rows)
    return found


_MATCHES = "doc_id bigint, item_id bigint, similarity double, start_word bigint, passage string"


class ItemIndex:
    """Benchmark items by shingle and by fingerprint block."""

    def __init__(self, items: pa.Table, settings: Settings):
        self.settings = settings
        self.ids, self.lengths, self.sets, prints, shingles, owners, offsets = [], [], [], [], [], [], []
        ids = items.column("item_id").to_pylist()
        for block in blocks(items.column("text").combine_chunks() if items.num_rows else pa.array([], pa.binary()), _PLAIN):
            counts = np.diff(block.first).tolist()
            for row, (words, own) in enumerate(zip(counts, block.shingles(settings.shingle_words), strict=True), block.row):
                if words >= settings.shingle_words and ids[row] is not None:
                    owners.append(np.full(len(own), len(self.ids)))
                    offsets.append(np.arange(len(own)))
                    shingles.append(own)
                    self.ids.append(ids[row])
                    self.lengths.append(words)
                    self.sets.append(np.unique(own, return_counts=True))
                    prints.append(fingerprints(own[None, :])[0])
        self.lengths, self.prints = np.array(self.lengths, dtype=np.int64), np.array(prints, dtype=np.uint64)
        joined = np.concatenate(shingles) if shingles else np.zeros(0, dtype=np.uint64)
        order = np.argsort(joined, kind="stable")
        self.shingles = joined[order]
        self.owners = np.concatenate(owners)[order] if owners else np.zeros(0, dtype=np.int64)
        self.offsets = np.concatenate(offsets)[order] if offsets else np.zeros(0, dtype=np.int64)
        self.known = np.zeros(1 << 20, dtype=bool)  # by a shingle's highest 20 bits
        self.known[self.shingles >> np.uint64(44)] = True
        self.table = self._multi_index()

    def _multi_index(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per block: for each of its values, the items whose own value is near enough."""
        width = 64 // self.settings.index_blocks
        flips = np.array([sum(1 << b for b in bits) for n in range(self.settings.block_radius + 1)
                          for bits in combinations(range(width), n)], dtype=np.int64)
        made = []
        for block in range(self.settings.index_blocks):
            own = (self.prints >> np.uint64(block * width)).astype(np.int64) & ((1 << width) - 1)
            near = (own[:, None] ^ flips).ravel()
            order = np.argsort(near, kind="stable")
            made.append((np.searchsorted(near[order], np.arange((1 << width) + 1)), order // len(flips)))
        return made

    def near(self, fingerprint: int, words: int) -> np.ndarray:
        """Items of that many words with fingerprints within the radius."""
        width = 64 // self.settings.index_blocks
        found = []
        for block, (starts, items) in enumerate(self.table):
            value = fingerprint >> block * width & (1 << width) - 1
            found.append(items[starts[value]:starts[value + 1]])
        items = np.unique(np.concatenate(found))
        apart = np.bitwise_count(self.prints[items] ^ np.uint64(fingerprint))
        return items[(apart <= self.settings.radius) & (self.lengths[items] == words)]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Shared over joint weight of the shingles; each weighs as often as it occurs."""
        shingles, counts = self.sets[item]
        own, weights = np.unique(window, return_counts=True)
        _, a, b = np.intersect1d(shingles, own, assume_unique=True, return_indices=True)
        shared = np.minimum(counts[a], weights[b]).sum()
        return float(shared / (counts.sum() + weights.sum() - shared))


def fingerprints(windows: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes: the bits that more than half of them have."""
    bits = np.unpackbits(windows[:, :, None].view(np.uint8), axis=2, bitorder="little")
    most = 2 * bits.sum(axis=1, dtype=np.int32) > windows.shape[1]
    return np.packbits(most, axis=1, bitorder="little").view(np.uint64)[:, 0]


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        column = batch.column("text")
        for block in blocks(column, _PLAIN):
            for row, shingles in enumerate(block.shingles(index.settings.shingle_words)):
                # A window without a shingle of any item has similarity 0 with all of them.
                hits = np.flatnonzero(index.known[shingles >> np.uint64(44)])
                if len(hits):
                    first, end = block.first[row:row + 2].tolist()
                    for item, similarity, start in _matches(shingles, hits, end - first, index):
                        last = min(first + start + int(index.lengths[item]), end) - 1
                        passage = column[block.row + row].as_py()[
                            block.starts[first + start] - block.texts[row]:block.ends[last] - block.texts[row]]
                        found.append((batch.column("doc_id")[block.row + row].as_py(), index.ids[item], similarity,
                                      start, passage.decode("utf-8", "replace")))
        columns = list(zip(*found, strict=True)) if found else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(
            columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.string()), strict=True)],
            names=["doc_id", "item_id", "similarity", "start_word", "passage"])


def _matches(shingles: np.ndarray, hits: np.ndarray, words: int, index: ItemIndex) -> list[tuple[int, float, int]]:
    """``(item, similarity, start word)`` of each item's best window."""
    begin, end = (np.searchsorted(index.shingles, shingles[hits], side=s) for s in ("left", "right"))
    counts = end - begin
    if not counts.any():
        return []
    at = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    lengths = index.lengths[index.owners[at]]
    # Windows that line up a shingle with its place in an item of the window's size.
    starts = np.clip(np.repeat(hits, counts) - index.offsets[at], 0, np.maximum(words - lengths, 0))
    best: dict[int, tuple[float, int]] = {}
    for length in np.unique(lengths).tolist():
        own = np.unique(starts[lengths == length])
        size = min(length, words) - index.settings.shingle_words + 1
        for part in range(0, len(own), 1024):
            windows = shingles[own[part:part + 1024, None] + np.arange(size)]
            for start, window, mark in zip(own[part:].tolist(), windows, fingerprints(windows).tolist(), strict=False):
                for item in index.near(mark, length).tolist():
                    similarity = index.similarity(item, window)
                    if similarity >= index.settings.similarity and (similarity, -start) > best.get(item, (0.0, 0)):
                        best[item] = similarity, -start
    merged: dict[int, tuple[int, float, int]] = {}
    for item, (similarity, start) in sorted(best.items(), key=lambda x: (-x[1][0], x[0])):
        merged.setdefault(index.ids[item], (item, similarity, -start))
    return sorted(merged.values())


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of ``benchmark`` found in ``documents``."""
    return find_benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                                   spark.read.parquet(f"{folder}/benchmark.parquet"))
