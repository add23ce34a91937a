"""Near-duplicate embeddings by p-stable hashing.

A vector of length one is projected on random directions; where it falls on a grid over
several of them is its bucket in one table. Vectors at a small Euclidean distance share a
bucket in at least one of many tables with near certainty, and only such pairs are
compared, by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.groups import in_blocks, least_connected, map_units, side_pairs
from darkstore.llm.links import connected_components
from darkstore.llm.scratch import Scratch


@dataclass(frozen=True)
class Settings:
    """At cosine 0.98 a pair shares no bucket in any table with a chance of 4 in 10 million."""

    cosine: float = 0.98
    tables: int = 48
    projections: int = 16
    width: float = 2.0
    block_rows: int = 1024


def link_similar_vectors(vectors: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``. Vectors of the
    same label and size are linked from ``cosine`` upwards, taken in double precision.
    ``n_links`` counts the others linked directly, copies included; ``component_id`` is the
    smallest id reachable, ``kept`` marks it. Vectors with a null label, and such that are
    null, empty, zero or hold null or non-finite numbers, have no links.
    """
    scratch = Scratch(vectors.sparkSession, "vector-duplicates")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    marks = scratch.write(rows.mapInArrow(lambda b: _marks(b, settings), _MARKS), "marks")

    # Equal vectors are one class, compared once through the smallest id.
    classes = marks.where("digest is not null").groupBy("digest") \
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    firsts = scratch.write(marks.join(classes, ["digest", "vec_id"]).dropDuplicates(["digest"]), "classes")
    buckets = firsts.select("vec_id", F.posexplode("buckets").alias("table", "bucket")) \
        .withColumn("bucket", F.xxhash64("table", "bucket"))
    units = in_blocks(buckets, "bucket", "vec_id", settings.block_rows).drop("bucket") \
        .join(firsts.select("vec_id", "vector", "buckets", "copies"), "vec_id")
    found = scratch.write(map_units(units, lambda t: _links(t, settings), "a bigint, b bigint, links bigint"), "links")

    components = connected_components(found.select("a", "b"), scratch, "components")
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    joined = classes.join(counts, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left") \
        .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
    return scratch.finish(
        marks.select("vec_id", "digest").join(joined, "digest", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id")))


_MARKS = "vec_id bigint, digest binary, vector binary, buckets array<bigint>"


def _marks(batches: Iterator[pa.RecordBatch], settings: Settings) -> Iterator[pa.RecordBatch]:
    """A digest of label and vector (null if it can't have links), its numbers, and its bucket in each table."""
    grids: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        digests, numbers, buckets = [], [], []
        for label, values in zip(batch.column("label").to_pylist(), batch.column("embedding"), strict=True):
            own = values.values.to_numpy(zero_copy_only=False) if values.is_valid else np.zeros(0)
            if label is None or not len(own) or not np.isfinite(own).all() or not (norm := _norm(own)):
                digests.append(None)
                numbers.append(None)
                buckets.append(None)
                continue
            if len(own) not in grids:
                random = np.random.default_rng(len(own))
                n = settings.tables * settings.projections
                grids[len(own)] = random.standard_normal((n, len(own))), random.uniform(0, settings.width, n)
            directions, shifts = grids[len(own)]
            cells = np.floor((directions @ (own / norm) + shifts) / settings.width).astype("<i4")
            own = own + 0.0  # no negative zeros
            digests.append(blake2b(f"{label}\0".encode() + own.tobytes(), digest_size=16).digest())
            numbers.append(own.tobytes())
            # Buckets of other labels or sizes are others.
            start = blake2b(f"{len(own)} {label}".encode(), digest_size=8)
            keys = []
            for cell in cells.reshape(settings.tables, -1):
                key = start.copy()
                key.update(cell.tobytes())
                keys.append(int.from_bytes(key.digest(), "little", signed=True))
            buckets.append(keys)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(digests, type=pa.binary()), pa.array(numbers, type=pa.binary()),
             pa.array(buckets, type=pa.list_(pa.int64()))], names=["vec_id", "digest", "vector", "buckets"])


def _norm(values: np.ndarray) -> float:
    """Length, scaled first so that very large or small numbers neither overflow nor vanish."""
    most = np.abs(values).max()
    return float(most * np.sqrt(((values / most) ** 2).sum())) if most else 0.0


def _links(table: pa.Table, settings: Settings) -> Iterator[pa.RecordBatch]:
    """Per vector with links in this unit: ``a``, a smaller or equal id connected to it ``b``, and its number of links.

    A pair that shares buckets of several tables counts in the first of them only.
    """
    ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
    number = table.column("table")[0].as_py()
    vectors = np.frombuffer(b"".join(table.column("vector").to_pylist()), dtype=np.float64).reshape(len(ids), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    near = (vectors @ vectors.T / np.outer(norms, norms) >= settings.cosine) & side_pairs(table.column("side").to_numpy())
    a, b = np.nonzero(near)
    if not len(a):
        return
    if number:
        buckets = np.array([k[:number] for k in table.column("buckets").to_pylist()])
        new = np.ones(len(a), dtype=bool)
        for k in range(number):
            new &= buckets[a, k] != buckets[b, k]
        a, b = a[new], b[new]
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    links = np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
    least, some = least_connected(ids, a, b), links > 0
    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(least[some]), pa.array(links[some])], names=["a", "b", "links"])


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of ``embeddings`` with its links and group."""
    return link_similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
