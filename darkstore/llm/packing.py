"""Packing of tokenised documents into sequences of a fixed length.

Documents are placed best-fit into sequences, and a local search then exchanges one
piece for one, one for two, or moves pieces between sequences that aren't full. Each
step fills the fuller of two sequences further, so the sum of squared fills rises and
the emptiest sequences run empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.groups import map_units
from darkstore.llm.scratch import Scratch
from darkstore.llm.tokens import default_tokenizer, load

END_ID = 2
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, end_id: int = END_ID,
                  with_ids: bool = True) -> DataFrame:
    """Tokenised documents in pieces of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and, with
    ``with_ids``, ``ids``. Every document ends with ``end_id``, so a null or empty text is
    one piece of one token. Only documents above the capacity are cut; all their pieces
    are full but the first, which takes what is left over.
    """
    return _documents(docs).mapInArrow(_cutter(capacity, tokenizer, end_id, with_ids), _PIECES + ", ids array<int>" * with_ids)


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _cutter(capacity: int, tokenizer: str | None, end_id: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    path = tokenizer or default_tokenizer()
    names = [f.split()[0] for f in _PIECES.split(", ")] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = load(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, ids = [], []
                for doc, text in zip(*(c.slice(at, 256).to_pylist() for c in batch.columns), strict=True):
                    own = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)] if len(own) > capacity \
                        else [0, len(own)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append((doc, piece, a, b - a, zlib.crc32(own[a:b])))
                        ids.append(own[a:b])
                columns = [pa.array(c, type=t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                if with_ids:
                    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def pack_pieces(pieces: DataFrame, capacity: int = 1024, group_pieces: int = 50_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (place in the sequence, without gaps from 0) to pieces.

    ``pieces`` is a stored table with ``doc_id``, ``piece`` and ``length``. Pieces are dealt
    by hash into groups of about ``group_pieces``, each packed in one task; a group leaves
    at most a few sequences part-full, whatever the size of the table. Pieces longer than
    the capacity raise an error; an empty table gives no rows.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    dealt = pieces.withColumn("unit", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("bigint"))

    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        places = pack(table.column("length").to_numpy().tolist(), capacity)
        group = table.column("unit")[0].as_py()
        table = table.drop_columns("unit") \
            .append_column("sequence_id", pa.array(places[:, 0] + (group << 32))) \
            .append_column("offset", pa.array(places[:, 1]))
        yield from table.to_batches(max_chunksize=10_000)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_units(dealt, work, f"{schema}, sequence_id bigint, offset bigint")


def pack(lengths: list[int], capacity: int) -> np.ndarray:
    """Sequence and offset of each length."""
    if lengths and not 0 < min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    sequences = _improve(_best_fit(lengths, capacity), lengths, capacity)
    places = np.zeros((len(lengths), 2), dtype=np.int64)
    for number, members in enumerate(sequences):
        offset = 0
        for i in members:
            places[i] = number, offset
            offset += lengths[i]
    return places


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest sequence that has room."""
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: a sequence has room for exactly r tokens
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[i]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            members = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, members = capacity, []
        members.append(i)
        by_room[room - length].append(members)
        rooms |= 1 << (room - length)
    return [members for sequences in by_room for members in sequences]


def _improve(sequences: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search among sequences that aren't full, until a pass empties none."""
    fill = lambda members: sum(lengths[i] for i in members)
    least = -(-sum(lengths) // capacity)
    while len(sequences) > least:
        full = [s for s in sequences if fill(s) == capacity]
        part = sorted((s for s in sequences if fill(s) < capacity), key=fill, reverse=True)
        places: list[set[tuple[int, int]]] = [set() for _ in range(capacity + 1)]  # by length: (sequence, piece)
        there = 0  # bit n: a piece of n tokens lies in a less full sequence

        def put(number: int, i: int) -> None:
            nonlocal there
            places[lengths[i]].add((number, i))
            there |= 1 << lengths[i]

        def take(number: int, i: int) -> None:
            nonlocal there
            places[lengths[i]].discard((number, i))
            if not places[lengths[i]]:
                there &= ~(1 << lengths[i])

        for number, members in enumerate(part):
            for i in members:
                put(number, i)
        for number, members in enumerate(part):
            for i in members:
                take(number, i)
            room = capacity - fill(members)
            while room and there:
                # Give nothing, one piece or two, and get one that is longer by at most the room.
                # Only lengths matter, and a sequence has few different ones: two pieces of each stand for all.
                alike: dict[int, list[int]] = {}
                for i in members:
                    alike.setdefault(lengths[i], []).append(i)
                some = [i for same in alike.values() for i in same[:2]]
                given = [(), *((same[0],) for same in alike.values()), *combinations(some, 2)]
                gains = [((there >> (size := fill(g)) + 1 & (1 << room) - 1).bit_length(), size, g) for g in given
                         if fill(g) < capacity]
                gain, size, best = max(gains, key=lambda g: (g[0], -len(g[2])))
                if not gain:
                    break
                other, i = next(iter(places[size + gain]))
                take(other, i)
                part[other].remove(i)
                members.append(i)
                for j in best:
                    members.remove(j)
                    part[other].append(j)
                    put(other, j)
                room -= gain
        left = full + [s for s in part if s]
        if len(left) == len(sequences):
            return left
        sequences = left
    return sequences


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Cut and pack documents: the pieces of :func:`cut_documents` with their places.

    Pieces that carry their ids are packed by the task that tokenised them, so that ids are
    neither stored nor moved in between; other pieces are dealt anew, as in :func:`pack_pieces`.
    Null and empty texts are pieces of one token, repeated rows are packed each, an empty
    table gives no rows, and columns besides ``doc_id`` and ``text`` are left out.
    """
    if with_ids:
        return _pack_where_cut(docs, capacity, tokenizer)
    scratch = Scratch(docs.sparkSession, "packing")
    return pack_pieces(scratch.write(cut_documents(docs, capacity, tokenizer, with_ids=False), "pieces"), capacity)


def _pack_where_cut(docs: DataFrame, capacity: int, tokenizer: str | None, group_tokens: int = 8 << 20) -> DataFrame:
    """Pack groups of about ``group_tokens`` consecutive tokens; each leaves at most a few sequences part-full."""
    cut = _cutter(capacity, tokenizer, END_ID, True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = TaskContext.get().partitionId() << 40  # a task that is run again gives the same numbers
        held, tokens = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal used
            places = pack([n for b in held for n in b.column("length").to_pylist()], capacity)
            at = 0
            for b in held:
                own = places[at:at + b.num_rows]
                at += b.num_rows
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(own[:, 0] + used), pa.array(own[:, 1])],
                                                 names=[*b.schema.names, "sequence_id", "offset"])
            used += int(places[:, 0].max()) + 1

        for batch in cut(batches):
            held.append(batch)
            tokens += len(batch.column("ids").flatten())
            if tokens >= group_tokens:
                yield from packed()
                held, tokens = [], 0
        if held:
            yield from packed()

    return _documents(docs).mapInArrow(run, f"{_PIECES}, ids array<int>, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of ``documents`` with its place in a sequence of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), with_ids=False)
