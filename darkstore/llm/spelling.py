"""Spelling variants: words that one inserted, deleted or replaced letter turns into each other.

One edit changes the counts of at most two letters by one each. Words are therefore points
in the space of letter counts, where a k-d tree for each length finds all that are near
enough; the order of their letters then decides. Boxes of the space are searched in
parallel.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkstore.llm.scratch import Scratch

WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Letters a to z have a dimension each, all others share six; counts above four are four. This only brings points nearer.
_DIMENSION = np.array([b - 97 if 97 <= b < 123 else 26 + b % 6 for b in range(256)])
_DIMENSIONS, _MOST = 32, 4
_LEAF = 24  # points in a leaf of a tree
_QUERIES = 1 << 13  # words searched for at a time


@dataclass(frozen=True)
class Settings:
    min_letters: int = 6
    min_count: int = 5
    times: int = 5  #: a word's form must be so many times as frequent
    box_words: int = 20_000  #: about so many words are indexed by one task
    sample_words: int = 50_000  #: boxes are drawn so that these are dealt evenly; all words are dealt by them


def group_spellings(docs: DataFrame, settings: Settings = Settings(), text_column: str = "text") -> DataFrame:
    """Per frequent word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of Latin letters, A-Z lower-cased; ``n`` counts them in all texts. A
    word's ``form`` is the most frequent of the ``n_near`` words that are one edit away (of
    equals the first in code-point order), if it is ``times`` as frequent as the word, else
    null. ``root`` is where the forms lead in the end, for words without a form themselves.
    Null and empty texts have no words; repeated rows count each. No words give no rows.
    """
    scratch = Scratch(docs.sparkSession, "spellings")
    counts = docs.select(F.col(text_column).cast("binary").alias("text")).mapInArrow(_count, "word string, n bigint")
    words = scratch.write(counts.where(F.length("word") >= settings.min_letters).groupBy("word").agg(F.sum("n").alias("n"))
                          .where(F.col("n") >= settings.min_count), "words")
    near = scratch.write(near_words(words, settings), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    formed = F.coalesce(-F.col("best.col1") >= settings.times * F.col("n"), F.lit(False))
    forms = scratch.write(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best.near")).alias("form"),
        F.when(formed, -F.col("best.col1")).alias("form_n")), "forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")), scratch)
    return scratch.finish(forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def words_of(text: bytes) -> list[str]:
    """The Latin words of a UTF-8 text, A-Z lower-cased."""
    return WORD.findall(text.translate(_LOWER).decode())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column(0).to_pylist():
            if text:
                counts.update(words_of(text))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def _roots(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow links to their ends; every round doubles the steps taken. Forms grow in frequency, so there are no circles."""
    links, step = scratch.write(links, "roots-0"), 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        longer = scratch.write(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{step}")
        if longer.where("moved").isEmpty():
            return links
        links = longer.drop("moved")


def near_words(words: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``(word, near, near_n)`` for any two of the distinct ``words`` that are one edit apart, both ways.

    ``words`` has Latin words and their counts ``n``.
    """
    total = words.count()
    sample = words.orderBy(F.xxhash64("word"), "word").limit(settings.sample_words).select("word").toPandas()["word"].tolist()
    boxes = _boxes(sample, settings.box_words * len(sample) / max(total, 1))
    dealt = words.mapInArrow(lambda b: _deal(b, boxes), "length int, box int, query boolean, word string, n bigint")
    return dealt.repartition("length", "box").sortWithinPartitions("length", "box", "query") \
        .mapInArrow(_search, "word string, near string, near_n bigint")


def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def _points(letters: np.ndarray) -> np.ndarray:
    """Letter counts in unary, packed in two numbers: the L1 distance of two points is the number of unequal bits."""
    counts = np.zeros((len(letters), _DIMENSIONS), dtype=np.uint8)
    rows = np.arange(len(letters))
    for column in letters.T:
        counts[rows, _DIMENSION[column]] += counts[rows, _DIMENSION[column]] < _MOST
    return np.packbits(counts[:, :, None] > np.arange(_MOST), axis=None).view(np.uint64).reshape(-1, 2)


class Tree:
    """A k-d tree. Nodes split their points by whether a letter occurs so many times, where that halves them best."""

    def __init__(self, points: np.ndarray, leaf: float):
        self.points, self.order = points, np.arange(len(points))
        self.nodes: list[tuple[int, int, int]] = []  # range of points in order, and the first child (the second follows), if any
        self.low, self.high = [], []
        bits = np.unpackbits(points.view(np.uint8), axis=1)
        open_nodes = [(0, len(points))]
        for number, (a, b) in enumerate(open_nodes):
            own = self.order[a:b]
            self.low.append(np.bitwise_and.reduce(points[own], axis=0))
            self.high.append(np.bitwise_or.reduce(points[own], axis=0))
            child = 0
            if b - a > leaf:
                sizes = bits[own].sum(axis=0, dtype=np.int64)
                bit = np.minimum(sizes, b - a - sizes).argmax()
                if 0 < sizes[bit] < b - a:
                    side = bits[own, bit]
                    self.order[a:b] = own[np.argsort(side, kind="stable")]
                    cut, child = b - int(sizes[bit]), len(open_nodes)
                    open_nodes += [(a, cut), (cut, b)]
            self.nodes.append((a, b, child))

    def boxes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(low, high) for low, high, (_, _, child) in zip(self.low, self.high, self.nodes, strict=True) if not child]

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of queries and points at most so far apart."""
        todo = [(0, np.arange(len(queries)))]
        while todo:
            node, alive = todo.pop()
            own = queries[alive]
            alive = alive[box_distance(own, self.low[node], self.high[node]) <= radius]
            if not len(alive):
                continue
            a, b, child = self.nodes[node]
            if child:
                todo += [(child, alive), (child + 1, alive)]
            else:
                ids = self.order[a:b]
                apart = np.bitwise_count(queries[alive][:, None, :] ^ self.points[ids][None, :, :])
                q, p = np.nonzero(apart[:, :, 0] + apart[:, :, 1] <= radius)
                yield alive[q], ids[p]


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """L1 distance of each point from a box between two corners."""
    missing = np.bitwise_count(low & ~points) + np.bitwise_count(points & ~high)
    return missing[:, 0] + missing[:, 1]


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows are one edit apart: one letter replaced in words of equal length, else one inserted."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= size


def _by_length(words: list[str]) -> dict[int, np.ndarray]:
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    return {int(n): np.flatnonzero(sizes == n) for n in np.unique(sizes)}


def _boxes(sample: list[str], size: float) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """Split bits for each length: a tree over sampled words whose leaves hold ``size`` of them."""
    return {n: _splits(_points(_letters([sample[i] for i in rows])), size) for n, rows in _by_length(sample).items()}


def _splits(points: np.ndarray, size: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Boxes that cover the whole space: the bits that a leaf's points must have, and those that they may have."""
    everything = np.full(2, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    todo, found = [(points, np.zeros(2, dtype=np.uint64), everything)], []
    while todo:
        own, low, high = todo.pop()
        bits = np.unpackbits(own.view(np.uint8), axis=1)
        sizes = bits.sum(axis=0, dtype=np.int64)
        bit = int(np.minimum(sizes, len(own) - sizes).argmax()) if len(own) else 0
        if len(own) <= size or not 0 < sizes[bit] < len(own):
            found.append((low, high))
            continue
        mask = np.packbits(np.arange(128) == bit).view(np.uint64)
        has = bits[:, bit] == 1
        todo += [(own[has], low | mask, high), (own[~has], low, high & ~mask)]
    return found


def _deal(batches: Iterator[pa.RecordBatch], boxes: dict[int, list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    """Each word goes to its own box as a point, and as a query to all boxes near enough of its length and of the one below."""
    whole = _splits(np.zeros((0, 2), dtype=np.uint64), 0)
    for batch in batches:
        words = batch.column("word").to_pylist()
        for length, rows in _by_length(words).items():
            points = _points(_letters([words[i] for i in rows]))
            for index, radius in ((length, 2), (length - 1, 1)):
                for box, (low, high) in enumerate(boxes.get(index, whole)):
                    apart = box_distance(points, low, high)
                    for query in (False, True) if index == length else (True,):
                        some = rows[apart <= radius * query]
                        n = len(some)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(n, index, dtype=np.int32)), pa.array(np.full(n, box, dtype=np.int32)), pa.array(np.full(n, query)),
                            batch.column("word").take(pa.array(some)), batch.column("n").take(pa.array(some))],
                            names=["length", "box", "query", "word", "n"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the points of each box, which come first, and search for its queries."""
    unit, held, index = None, [], None
    for batch in batches:
        keys = batch.column("length").to_numpy().astype(np.int64) << 32 | batch.column("box").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if keys[a] != unit:
                unit, held, index = keys[a], [], None
            part = batch.slice(a, b - a)
            queries = part.filter(part.column("query"))
            if queries.num_rows < part.num_rows:
                held.append(part.slice(0, part.num_rows - queries.num_rows))
            if queries.num_rows and (held or index):
                if held:
                    points = pa.Table.from_batches(held).select(["word", "n"]).combine_chunks()
                    letters = _letters(points["word"].to_pylist())
                    index, held = (points, letters, Tree(_points(letters), _LEAF)), []
                for at in range(0, queries.num_rows, _QUERIES):
                    yield from _near(queries.slice(at, _QUERIES), *index)


def _near(queries: pa.RecordBatch, points: pa.Table, letters: np.ndarray, tree: Tree) -> Iterator[pa.RecordBatch]:
    words = queries.column("word").to_pylist()
    for length, rows in _by_length(words).items():
        own = _letters([words[i] for i in rows])
        longer = length > letters.shape[1]
        pairs = [(q[near], p[near]) for q, p in tree.within(_points(own), 1 if longer else 2) for near in [one_edit(letters[p], own[q])]]
        if pairs:
            q, p = (np.concatenate(x) for x in zip(*pairs, strict=True))
            mine, theirs = queries.take(pa.array(rows[q])), points.take(pa.array(p)).combine_chunks().to_batches()
            for other in theirs:
                yield pa.RecordBatch.from_arrays([mine["word"], other["word"], other["n"]], names=["word", "near", "near_n"])
                if longer:  # words of equal length are queries of each other
                    yield pa.RecordBatch.from_arrays([other["word"], mine["word"], mine["n"]], names=["word", "near", "near_n"])
