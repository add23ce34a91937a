"""Near-duplicate documents by b-bit MinHash.

Every document is reduced to the minima of many hash functions over its word
shingles. Documents that agree in a whole band of minima are candidates; of each
minimum only the lowest bits are kept, packed into a few words, and counting equal
bits gives an estimate of the similarity, corrected for values that agree by chance.
Likely pairs are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.groups import in_blocks, least_connected, map_units, side_pairs
from darkstore.llm.links import connected_components
from darkstore.llm.scratch import Scratch
from darkstore.llm.words import blocks, mix


@dataclass(frozen=True)
class Settings:
    """Of 32 bands of 4 minima, a pair at similarity 0.75 misses all with a chance of 5 in a million."""

    shingle_words: int = 5
    percent: int = 75  #: linked from this similarity (intersection over union)
    bands: int = 32
    band_rows: int = 4
    deviations: float = 4.5  #: estimates may fall short of the limit by so many standard deviations
    block_rows: int = 1024  #: larger candidate groups are compared in blocks of this size,
    text_rows: int = 512  #: and in such ones where their texts are needed

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_estimate(self) -> float:
        agree = self.percent / 100 + (1 - self.percent / 100) / 4
        return self.percent / 100 - self.deviations * sqrt(agree * (1 - agree) / self.hashes) / 0.75


def link_near_duplicates(docs: DataFrame, settings: Settings = Settings(), id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are lower-cased (A-Z) runs of anything but ASCII white space. Documents are
    linked at a similarity of ``percent`` or more; ``component_id`` is the smallest id
    reachable over links and ``kept`` marks that document. A text shorter than a shingle
    is one shingle; null texts and texts without words have none and no links. Rows
    repeated under one id are linked like any copies. An empty table gives no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    marks = scratch.write(docs.mapInArrow(lambda b: _marks(b, settings), _MARKS), "marks")

    # Documents with equal sets are one class, compared once through its smallest id.
    sets = marks.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"))
    firsts = marks.join(sets, ["set_a", "set_b", "doc_id"], "left_semi").select("doc_id", "n_shingles", "bits", "bands")

    # Candidates share a band; the packed bits tell which of them may be linked.
    bands = firsts.select("doc_id", F.explode("bands").alias("band"))
    units = in_blocks(bands, "band", "doc_id", settings.block_rows).drop("band").join(firsts.drop("bands"), "doc_id")
    likely = map_units(units, lambda t: _likely(t, settings), "a bigint, b bigint")
    clusters = scratch.write(connected_components(likely, scratch, "clusters"), "clusters")

    # Each cluster's texts come together once, so that its likely pairs can be confirmed.
    units = in_blocks(clusters.withColumnRenamed("node", "doc_id"), "component", "doc_id", settings.text_rows) \
        .drop("component").join(firsts.drop("bands"), "doc_id")
    links = map_units(units.join(docs, "doc_id"), lambda t: _confirmed(t, settings), "a bigint, b bigint")
    components = connected_components(links, scratch, "components").withColumnRenamed("node", "doc_id")

    classes = sets.join(components, "doc_id", "left") \
        .select("set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id"))
    return scratch.finish(
        marks.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id")))


_MARKS = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, bits binary"


def _marks(batches: Iterator[pa.RecordBatch], settings: Settings) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit digest of the set, the bands' keys and the packed low bits of the minima."""
    random = np.random.default_rng(20)
    factors = random.integers(0, 1 << 32, settings.hashes, dtype=np.uint32)[:, None] | np.uint32(1)
    shifts = random.integers(0, 1 << 32, settings.hashes, dtype=np.uint32)[:, None]
    number = np.arange(1, settings.bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    step = 4096  # shingles at a time, so that a very long text needs no more memory
    for batch in batches:
        n = batch.num_rows
        sizes, digests = np.zeros(n, dtype=np.int64), np.zeros((n, 2), dtype=np.uint64)
        minima = np.full((n, settings.hashes), 0xFFFFFFFF, dtype=np.uint32)
        for block in blocks(batch.column("text")):
            for row, shingles in enumerate(block.shingles(settings.shingle_words), block.row):
                if len(shingles):
                    shingles = np.unique(shingles)
                    sizes[row] = len(shingles)
                    digests[row] = shingles.sum(), mix(shingles + np.uint64(1)).sum()
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    for at in range(0, len(short), step):
                        np.minimum(minima[row], (short[at:at + step] * factors + shifts).min(axis=1), out=minima[row])
        # A minimum's own bits tell how small it is; those of its mixed value are even.
        spread = mix(minima.astype(np.uint64) + np.uint64(1))
        keys = np.zeros((n, settings.bands), dtype=np.uint64)
        for k in range(settings.band_rows):
            keys = mix(keys + spread[:, k::settings.band_rows])
        keys = (keys ^ number).view(np.int64)
        low = np.stack([spread >> np.uint64(40) & np.uint64(1), spread >> np.uint64(41) & np.uint64(1)], axis=2)
        packed = np.packbits(low.astype(np.uint8).reshape(n, -1), axis=1)
        ends = np.arange(n + 1, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes), pa.array(digests[:, 0].view(np.int64)),
            pa.array(digests[:, 1].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends * settings.bands), pa.array(keys.ravel())),
            pa.array(list(map(bytes, packed)), type=pa.binary()),
        ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"])


def _estimates(table: pa.Table, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of every two rows of a unit by their packed bits, and which pairs may be linked."""
    ids, sizes = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
    packed = np.frombuffer(b"".join(table.column("bits").to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
    unlike = np.zeros((len(ids), len(ids)), dtype=np.uint16)
    for word in packed.T:
        apart = word[:, None] ^ word[None, :]
        unlike += np.bitwise_count((apart | apart >> np.uint64(1)) & np.uint64(0x5555555555555555))
    # Of unequal minima, one in four agrees in two bits by chance.
    estimate = 1 - unlike.astype(np.float32) / settings.hashes * (4 / 3)
    near = (estimate >= settings.least_estimate) & side_pairs(table.column("side").to_numpy())
    near &= 100 * np.minimum.outer(sizes, sizes) >= settings.percent * np.maximum.outer(sizes, sizes)
    near &= ids[:, None] != ids[None, :]
    return estimate, near


def _likely(table: pa.Table, settings: Settings) -> Iterator[pa.RecordBatch]:
    """``(a, b)``: each document that may have a link, and the smallest id that such pairs connect it to."""
    a, b = np.nonzero(_estimates(table, settings)[1])
    if len(a):
        ids = table.column("doc_id").to_numpy()
        least = least_connected(ids, np.concatenate([a, b]), np.concatenate([b, a]))
        some = least != ids
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(least[some])], names=["a", "b"])


def _confirmed(table: pa.Table, settings: Settings) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` that connect whatever full shingle sets connect in a unit.

    The likeliest partner of each document is tried first; a pair that other links already
    connect needs no test of its own, any other likely pair gets one.
    """
    estimate, near = _estimates(table, settings)
    near |= near.T
    texts = table.column("text").combine_chunks()
    sets: dict[int, np.ndarray] = {}

    def full_set(row: int) -> np.ndarray:
        if row not in sets:
            sets[row] = np.unique(next(next(blocks(texts.slice(row, 1))).shingles(settings.shingle_words)))
        return sets[row]

    group, found = np.arange(len(near)), []
    while True:
        open_pairs = near & (group[:, None] != group[None, :])
        rows = np.flatnonzero(open_pairs.any(axis=1))
        if not len(rows):
            break
        partners = np.where(open_pairs[rows], estimate[rows], -9).argmax(axis=1)
        for i, j in zip(rows.tolist(), partners.tolist(), strict=True):
            if near[i, j] and group[i] != group[j]:
                near[i, j] = near[j, i] = False
                x, y = full_set(i), full_set(j)
                shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                if 100 * shared >= settings.percent * (len(x) + len(y) - shared):
                    found.append((i, j))
                    group[group == group[j]] = group[i]
    if found:
        ids, (a, b) = table.column("doc_id").to_numpy(), np.array(found).T
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` with its group of near duplicates."""
    return link_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
