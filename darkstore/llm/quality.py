"""Document quality by supervised subword embeddings.

Every word and every run of three and four bytes in or around a word is hashed to a
vector, and a word that repeats the one before it adds a vector of its own, the same for
all words; a document is the mean of its vectors, and a softmax over two classes scores
it. The vectors are trained here by stochastic gradient descent in numpy. As the score
is linear in the mean, applying a trained model needs only one number per hash bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.words import blocks, buffers


@dataclass(frozen=True)
class Settings:
    buckets_log2: int = 17
    size: int = 16
    gram_bytes: tuple[int, ...] = (3, 4)
    steps: int = 24_000  #: of gradient descent; few documents are gone over more often
    rate: float = 0.5
    sample_rows: int = 8000  #: labelled documents to learn from, at most


def features(column: pa.Array, settings: Settings) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block: its first row, number of texts, and each feature's bucket and text.

    Every text has one feature of its own for its end, so an empty text has that alone.
    """
    base, data = buffers(column)
    for block in blocks(column):
        n = len(block)
        texts = np.arange(n, dtype=np.int64)
        part = data[base[block.row]:base[block.row] + block.texts[-1]]
        words = np.repeat(texts, np.diff(block.first))
        again = words[1:][(block.hashes[1:] == block.hashes[:-1]) & (words[1:] == words[:-1])]
        found = [np.zeros(n, dtype=np.uint32), np.ones(len(again), dtype=np.uint32),
                 (block.hashes >> np.uint64(64 - settings.buckets_log2)).astype(np.uint32)]
        owners = [texts, again, words]
        space = part <= 32
        letters = np.where(space, 32, part).astype(np.uint32)
        owner = np.repeat(texts, np.diff(block.texts))
        for gram in settings.gram_bytes:
            if len(part) < gram:
                continue
            ends = len(part) - gram + 1
            code, inside = letters[:ends], owner[:ends] == owner[gram - 1:]
            for k in range(1, gram):
                code = code * np.uint32(0x01000193) + letters[k:ends + k]
                if k < gram - 1:
                    inside &= ~space[k:ends + k]
            code = (code ^ (code >> np.uint32(15))) * np.uint32(0x9E3779B1)
            found.append((code >> np.uint32(32 - settings.buckets_log2))[inside])
            owners.append(owner[:ends][inside])
        yield block.row, n, np.concatenate(found), np.concatenate(owners)


def train(samples: Iterator[tuple[pa.Array, np.ndarray]], settings: Settings, seed: int = 3) -> np.ndarray:
    """Each bucket's share in the difference of the two classes' scores, from batches of texts with their classes.

    Of a text only its counts per bucket are held, which a long text doesn't have more of than there are buckets.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << settings.buckets_log2, settings.size)).astype(np.float32) / settings.size
    output = np.zeros((2, settings.size), dtype=np.float32)
    bags = []  # per text: its buckets and how often it has each, as parts of one array per block
    for good, (row, n, buckets, owners) in ((good, part) for texts, good in samples for part in features(texts, settings)):
        both, counts = np.unique(owners << settings.buckets_log2 | buckets, return_counts=True)
        used, counts = (both & ((1 << settings.buckets_log2) - 1)).astype(np.uint32), counts.astype(np.float32)
        cuts = np.searchsorted(both, np.arange(n + 1) << settings.buckets_log2)
        bags += [(used[a:b], counts[a:b], int(good[i])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), row)]
    for step in range(settings.steps):
        if step % len(bags) == 0:
            order = random.permutation(len(bags))
        used, counts, label = bags[order[step % len(bags)]]
        weights = counts / counts.sum()
        rate = np.float32(settings.rate * (1 - step / settings.steps))
        own = vectors[used]
        mean = weights @ own
        scores = np.exp(output @ mean - (output @ mean).max())
        error = scores / scores.sum()
        error[label] -= 1
        back = error @ output
        output -= rate * np.outer(error, mean)
        # Scaled like fastText's: each feature moves by the whole gradient, weighted by its share at most once.
        vectors[used] = own - rate * np.minimum(weights * len(used), 1)[:, None] * back
    return (vectors @ (output[1] - output[0])).astype(np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(), score_column: str = "score") -> DataFrame:
    """Adds ``score_column`` (0 to 1, higher: label 1 is likelier) to the documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; nulls are ignored). The model learns
    from at most ``sample_rows`` of them, chosen by hash, and reads nothing but ``text``.
    Null texts are scored as empty ones; without labels every score is 0.5. All other
    columns stay as they are, but for one named like the score, which is replaced.
    """
    chosen = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_good")) \
        .distinct().orderBy(F.xxhash64("_id"), "_good").limit(settings.sample_rows)
    rows = docs.select(F.col("doc_id").alias("_id"), F.col("text").cast("binary").alias("text")) \
        .join(F.broadcast(chosen), "_id") \
        .orderBy("_id", "_good").limit(settings.sample_rows).select("text", "_good")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first:
            weights = train(((b.column(0), b.column(1).to_numpy()) for b in chain([first], batches)), settings)
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], names=["weights"])

    # The sample is bounded, so one task trains; without labels every score is 0.5.
    learnt = rows.withColumnRenamed("_good", "good").mapInArrow(learn, "weights binary").first()
    weights = np.frombuffer(learnt.weights, dtype=np.float32) if learnt else np.zeros(1 << settings.buckets_log2, dtype=np.float32)
    model = docs.sparkSession.sparkContext.broadcast(weights)

    others = [c for c in docs.columns if c != score_column]
    schema = docs.select(*others).schema.add(score_column, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, n, buckets, owners in features(batch.columns[-1], settings):
                sums = np.bincount(owners, weights=model.value[buckets], minlength=n)
                scores[row:row + n] = 1 / (1 + np.exp(-sums / np.bincount(owners, minlength=n)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=schema.names)

    own = "_" * max(map(len, docs.columns)) + "text"  # longer than any column of the documents
    return docs.select(*others, F.col("text").cast("binary").alias(own)).mapInArrow(run, schema)


def held_out(column: str = "doc_id"):
    """A fifth of the documents, by checksum of their id, that no model learns from."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


PREDICT_FROM = 0.3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; the held-out ones test the model."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
