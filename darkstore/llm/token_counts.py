"""Token counts by section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document as a model
will see it. Here the whole text is encoded once; every token's span of the text is
joined to the sections' spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.tokens import default_tokenizer, load


def count_section_tokens(docs: DataFrame, tokenizer: str | None = None, separator: str = "\n") -> DataFrame:
    """One row per section: ``doc_id``, ``section`` (from 0), ``start``, ``end``, ``n_tokens``.

    Sections end with each ``separator``, which belongs to the section that it ends.
    ``start`` and ``end`` count characters; sections cover the text without gaps. A token
    that crosses a boundary counts for the section with the larger part of its bytes, the
    earliest of equals, so the sections' counts add up to the document's. A null or empty
    text is one section without tokens. Repeated rows are counted each.
    """
    path, mark = tokenizer or default_tokenizer(), separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = load(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                parts = []
                for doc, text in zip(*(c.slice(at, 256).to_pylist() for c in batch.columns), strict=True):
                    text = text or ""
                    data = text.encode()
                    spans = np.concatenate([[0], np.cumsum(lengths[encoder.encode_to_numpy(text, allowed_special="all")])])
                    bounds = _bounds(data, mark)
                    # Bytes that go on with a character don't count as characters.
                    letters = np.concatenate([[0], np.cumsum(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80)])[bounds]
                    parts.append((np.full(len(bounds) - 1, -1 if doc is None else doc), doc is None, letters,
                                  token_sections(spans, bounds)))
                nulls = np.concatenate([np.full(len(p[0]), p[1]) for p in parts])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([p[0] for p in parts]).astype(np.int64), mask=nulls),
                    pa.array(np.concatenate([np.arange(len(p[0])) for p in parts]).astype(np.int32)),
                    pa.array(np.concatenate([p[2][:-1] for p in parts]).astype(np.int64)),
                    pa.array(np.concatenate([p[2][1:] for p in parts]).astype(np.int64)),
                    pa.array(np.concatenate([p[3] for p in parts]).astype(np.int64)),
                ], names=["doc_id", "section", "start", "end", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id bigint, section int, start bigint, end bigint, n_tokens bigint")


def _bounds(data: bytes, mark: bytes) -> np.ndarray:
    """Byte positions at which sections start, and the text's end."""
    bounds, at = [0], data.find(mark)
    while at >= 0:
        at += len(mark)
        if at < len(data):
            bounds.append(at)
        at = data.find(mark, at)
    return np.array([*bounds, len(data)])


def token_sections(spans: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens per section, from the tokens' and the sections' bounds."""
    sections = np.searchsorted(bounds[1:-1], spans[:-1], side="right")
    last = np.searchsorted(bounds[1:-1], spans[1:] - 1, side="right")
    for token in np.flatnonzero(sections != last).tolist():
        inside = np.clip(bounds[sections[token]:last[token] + 2], spans[token], spans[token + 1])
        sections[token] += np.argmax(np.diff(inside))
    return np.bincount(sections, minlength=len(bounds) - 1)


def document_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of ``documents``."""
    return count_section_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
