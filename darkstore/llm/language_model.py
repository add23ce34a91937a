"""Log-probabilities of texts by prediction by partial matching.

The model is a trie of byte contexts. Each byte is predicted from the bytes before it:
where the longest context has seen the byte, by how often; else the model escapes to the
context shorter by one byte, in which bytes of the longer one no longer count (symbol
exclusion). The trie is a table with one row per context and next byte, so it may grow
with the corpus; a task holds only the rows that its own block of documents needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darkstore.llm.scratch import Scratch
from darkstore.llm.words import blocks

# Bytes that UTF-8 never uses: one fills the context before a text, one ends the text.
_BEFORE, _END = b"\xfe", b"\xff"
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_END_WORD = -1
_WORD, _BYTE, _TEXT = 0, 1, 2
_UNIT = 1 << 32  # prices are rounded to such a part of 1
_STEP = 1 << 19  # bytes of text whose contexts are looked at together


@dataclass(frozen=True)
class Settings:
    order: int = 5  #: bytes of context, at most 6
    block_bytes: int = 64 << 20  #: text scored with one part of the model


def score_texts(docs: DataFrame, learn: Column, settings: Settings = Settings(), id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and log10 probabilities of its text, A-Z lower-cased.

    Both models learn from the documents for which ``learn`` is true. ``score`` is that of
    the byte model, the text's end included. ``base_score`` is that of single words, for
    comparison: words are runs of anything but ASCII white space, followed by one end,
    and half an occurrence is added to each. ``n_tokens`` counts words and end, ``n_known``
    those learnt, ``train_tokens`` all that was learnt from. A null text counts as empty.
    Repeated rows are learnt from and returned each. Without anything to learn from, all
    bytes are equally likely. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("binary").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    found = scratch.write(rows.mapInArrow(lambda b: _survey(b, settings), _FOUND), "found", "zstd")
    words = scratch.write(_counts(found, _WORD), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    prices = _prices(_counts(found, _BYTE), settings.order, scratch)
    # Whole numbers in place of fractions, and texts packed, as these rows are moved for every block.
    values = words.select(F.lit(_WORD).alias("kind"), "key", F.col("n").alias("value")) \
        .union(prices.select(F.lit(_BYTE), "key", F.round(F.col("price") * _UNIT).cast("bigint")))
    asked = found.where(F.col("kind") != _TEXT).select("block", "kind", "key")
    answers = asked.join(values.hint("shuffle_hash"), ["kind", "key"]).select("block", "kind", "key", "value", F.lit(None).alias("text"))
    texts = found.where(F.col("kind") == _TEXT).select("block", "kind", "key", F.lit(None), "text")
    all_words = total + 0.5 * (distinct + 1)
    scored = answers.union(texts).repartition("block").sortWithinPartitions("block", "kind") \
        .mapInArrow(lambda b: _score(b, settings, all_words), "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scratch.finish(scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score"))


def _counts(found: DataFrame, kind: int) -> DataFrame:
    return found.where(F.col("kind") == kind).groupBy("key").agg(F.sum("n").alias("n"))


def _prices(counts: DataFrame, order: int, scratch: Scratch) -> DataFrame:
    """Log10 probability of the last byte of each ``key`` after the bytes before it.

    ``counts`` has each run of ``order + 1`` bytes, packed in a number, and how often it was
    learnt (0 for runs that only need a price). A byte seen ``n`` times of ``total`` has the
    probability ``(n - 1/2) / total``; each distinct byte gives its half to the escape.
    """
    levels = {order: scratch.write(counts, f"contexts-{order}")}
    for length in range(order - 1, -1, -1):
        shorter = levels[length + 1].groupBy(_without_first("key", length + 1).alias("key")).agg(F.sum("n").alias("n"))
        levels[length] = scratch.write(shorter, f"contexts-{length}")

    # At most 256 rows share a context, so no window or join here has a large group.
    context = Window.partitionBy(F.shiftright("key", 8))
    seen = F.col("n") > 0
    node = [F.sum("n").over(context).alias("total"), F.count_if(seen).over(context).alias("distinct")]
    priced = levels[0].select("key", "n", *node).withColumn("escaped", -F.log10(F.lit(255) - F.col("distinct")))
    for length in range(1, order + 1):
        below = priced.select(F.col("key").alias("rest"), *(F.col(c).alias(f"{c}_below") for c in ("n", "total", "distinct", "escaped")))
        joined = levels[length].withColumn("rest", _without_first("key", length)).join(below, "rest")
        left = F.col("total_below") - F.coalesce(F.sum(F.when(seen, F.col("n_below"))).over(context), F.lit(0))
        priced = joined.select("*", *node, left.alias("left")).select(
            "key", "n", "total", "distinct",
            F.when(seen, None)  # no need to escape
            .when(F.col("n_below") > 0, F.log10((F.col("n_below") - 0.5) / F.col("left")))
            .otherwise(F.col("escaped_below") + _escape(F.col("distinct_below") - F.col("distinct"), F.col("left"))).alias("escaped"))
        priced = scratch.write(priced, f"prices-{length}")
        scratch.drop(f"contexts-{length}", *([f"prices-{length - 1}"] if length > 1 else []))
    return priced.select("key", F.when(seen, F.log10((F.col("n") - 0.5) / F.col("total")))
                         .otherwise(F.col("escaped") + _escape(F.col("distinct"), F.col("total"))).alias("price"))


def _without_first(key: str, length: int) -> Column:
    """A run of ``length + 1`` bytes without its first one."""
    return F.col(key).bitwiseAND(F.lit((1 << 8 * length) - 1))


def _escape(distinct: Column, total: Column) -> Column:
    """Log10 probability of leaving a context; certain where it has nothing left to offer."""
    return F.when(total > 0, F.log10(0.5 * distinct / total)).otherwise(0.0)


_FOUND = "block bigint, kind int, key bigint, n bigint, text binary"


def _survey(batches: Iterator[pa.RecordBatch], settings: Settings) -> Iterator[pa.RecordBatch]:
    """Deal texts into blocks; per block, the words and byte runs in it and how often they were learnt."""
    block, held, size = TaskContext.get().partitionId() << 32, [], 0
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            for learnt in (True, False):
                part = batch.slice(at, 1000)
                texts = part.filter(pc.equal(part.column("learn"), learnt)).column("text").fill_null(b"")
                data, _ = _joined(texts, settings.order)
                words = [b.hashes.view(np.int64) for b in blocks(texts)] + [np.full(len(texts), _END_WORD)]
                held.append(_counted(_WORD, np.concatenate(words), learnt))
                held += [_counted(_BYTE, keys, learnt) for _, keys in _keys(data, settings.order, 1 << 20)]
                size += len(data)
                if sum(len(t) for t in held[1:]) > 1_000_000:
                    held = [_merged(held)]
        none = pa.nulls(batch.num_rows, pa.int64())
        packed = pa.array([pack(text or b"") for text in batch.column("text").to_pylist()], pa.binary())
        yield _found(block, pa.array(np.full(batch.num_rows, _TEXT, dtype=np.int32)), batch.column("doc_id"), none, packed)
        if size >= settings.block_bytes:
            yield from _keys_found(block, _merged(held))
            block, held, size = block + 1, [], 0
    if held:
        yield from _keys_found(block, _merged(held))


def _counted(kind: int, keys: np.ndarray, learnt: bool) -> pa.Table:
    keys, n = np.unique(keys, return_counts=True)
    return pa.table({"kind": np.full(len(n), kind, dtype=np.int32), "key": keys, "n": n * learnt})


def _merged(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by(["kind", "key"]).aggregate([("n", "sum")])
    return merged.rename_columns(["kind", "key", "n"])


def _keys_found(block: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
    filler = pc.and_(pc.equal(table["kind"], _BYTE), pc.equal(pc.bit_wise_and(table["key"], 255), _BEFORE[0]))
    for part in table.filter(pc.invert(filler)).sort_by("key").combine_chunks().to_batches(max_chunksize=1 << 16):
        yield _found(block, part["kind"], part["key"], part["n"], pa.nulls(part.num_rows, pa.binary()))


def _found(block: int, *columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), block)), *columns], names=["block", "kind", "key", "n", "text"])


def _joined(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, each with its marks, and where each starts."""
    parts = [_BEFORE * order + text.translate(_LOWER) + _END for text in texts.to_pylist()]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    return np.frombuffer(b"".join(parts), dtype=np.uint8), starts


def _keys(data: np.ndarray, order: int, step: int = _STEP) -> Iterator[tuple[int, np.ndarray]]:
    """Every run of ``order + 1`` bytes, packed in a number, some at a time with the place of the first one's end."""
    for at in range(order, len(data), step):
        end = min(at + step, len(data))
        keys = data[at - order:end - order].astype(np.int64)
        for k in range(order - 1, -1, -1):
            keys <<= 8
            keys |= data[at - k:end - k]
        yield at, keys


class Lookup:
    """Values of distinct 64-bit keys. Keys that share a slot are left to another, smaller table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables, self.kind, factor = [], values.dtype, 0x9E3779B97F4A7C15
        while len(keys):
            bits = max(4, (2 * len(keys)).bit_length())
            table = (np.uint64(factor), np.uint64(64 - bits), np.full(1 << bits, -1, dtype=np.int64), np.zeros(1 << bits, dtype=self.kind))
            slots = (keys.view(np.uint64) * table[0] >> table[1]).view(np.int64)
            table[2][slots] = np.arange(len(keys))
            own = table[2][slots] == np.arange(len(keys))
            table[2][slots[own]], table[3][slots[own]] = keys[own], values[own]
            self.tables.append(table)
            keys, values, factor = keys[~own], values[~own], factor * 0xD6E8FEB86659FD93 % (1 << 64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, 0 for keys without one."""
        found, left = np.zeros(len(keys), dtype=self.kind), slice(None)
        for factor, shift, slots, values in self.tables:
            at = (keys.view(np.uint64) * factor >> shift).view(np.int64)
            here = slots[at] == keys
            found[left] = np.where(here, values[at], 0)
            left = np.flatnonzero(~here) if isinstance(left, slice) else left[~here]
            keys = keys[~here]
            if not len(keys):
                break
        return found


def _score(batches: Iterator[pa.RecordBatch], settings: Settings, all_words: float) -> Iterator[pa.RecordBatch]:
    """Add up the prices of each text. A block's prices come before its texts."""
    block, tables, model, unpack = None, [], None, zstandard.ZstdDecompressor().decompress
    for batch in batches:
        blocks_here = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(blocks_here[1:] != blocks_here[:-1]) + 1).tolist(), len(blocks_here)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            part = batch.slice(a, b - a)
            if not part.num_rows:
                continue
            if blocks_here[a] != block:
                block, tables, model = blocks_here[a], [], None
            texts = part.filter(pc.equal(part["kind"], _TEXT))
            if texts.num_rows < part.num_rows:
                tables.append(part.filter(pc.not_equal(part["kind"], _TEXT)).drop_columns(["text", "block"]))
            if texts.num_rows:
                if model is None:
                    model, tables = _Model(pa.Table.from_batches(tables), all_words), []
                # Some texts at a time, as they are unpacked here.
                for at in range(0, texts.num_rows, 1000):
                    own = pa.array([unpack(text) for text in texts["text"].slice(at, 1000).to_pylist()], pa.binary())
                    yield model.score(texts["key"].slice(at, 1000), own, settings.order)


class _Model:
    """What a block's texts need of the model."""

    def __init__(self, values: pa.Table, all_words: float):
        runs, words = (values.filter(pc.equal(values["kind"], k)) for k in (_BYTE, _WORD))
        self.runs = Lookup(runs["key"].to_numpy(), runs["value"].to_numpy() / _UNIT)
        self.words, self.all_words = Lookup(words["key"].to_numpy(), words["value"].to_numpy()), all_words

    def score(self, ids: pa.Array, texts: pa.Array, order: int) -> pa.RecordBatch:
        n = len(texts)
        data, starts = _joined(texts, order)
        score = np.zeros(n)
        for at, runs in _keys(data, order):
            # Marks before a text have no price.
            found = self.runs.get(runs)
            first, last = np.searchsorted(starts, [at, at + len(runs) - 1], side="right") - 1
            score[first:last + 1] += np.add.reduceat(found, np.maximum(starts[first:last + 1] - at, 0))

        ends = self.words.get(np.array([_END_WORD]))
        sizes, base, known = np.ones(n, dtype=np.int64), np.repeat(np.log10((ends + 0.5) / self.all_words), n), np.repeat(np.minimum(ends, 1), n)
        for b in blocks(texts):
            counts, of = self.words.get(b.hashes.view(np.int64)), np.repeat(np.arange(len(b)), np.diff(b.first))
            rows = slice(b.row, b.row + len(b))
            sizes[rows] += np.diff(b.first)
            base[rows] += np.bincount(of, np.log10((counts + 0.5) / self.all_words), len(b))
            known[rows] += np.bincount(of, counts > 0, len(b)).astype(np.int64)
        return pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(known), pa.array(base), pa.array(score)],
                                          names=["doc_id", "n_tokens", "n_known", "base_score", "score"])


def document_log_probabilities(spark, folder: str) -> DataFrame:
    """Score every document of ``documents``; four in five are learnt from, chosen by a checksum of their ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score_texts(docs, ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from learning; missing ids are."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 1, F.lit(True))
