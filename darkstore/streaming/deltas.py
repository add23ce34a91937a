"""Tables that streams keep current by appending, without rewriting what is stored.

Every micro-batch adds one part that holds only its own rows. Reading merges the parts,
e.g. to the latest version per order or to sums per hour. When several parts of about the
same size have come together, they are merged into one; so a row is rewritten a few times
in its life, however long the table grows, and a read finds a few parts.

A part's name tells which batches it covers, and it counts once it is complete. So a batch
that is repeated after a stop is not added twice, and a part that others were merged into
takes their place at once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PART = re.compile(r"size=(\d+)_first=(\d+)_last=(\d+)_[0-9a-f]+")


class DeltaTable:
    """The table at ``path``.

    ``merge`` turns the rows of several parts into current ones. It must not matter to it in
    which order rows come or whether some of them were merged before. ``fan`` parts of a size
    are merged into one of the next.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], fan: int = 8):
        self.spark, self.path, self.merge, self.fan = spark, path, merge, fan
        self.own: set[str] = set()  # parts written by this object; only these may be removed

    def _fs(self, name: str = ""):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def parts(self) -> list[tuple[int, int, int, str]]:
        """Size, first and last batch, and name of each part that counts, oldest first."""
        fs, root = self._fs()
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        found = sorted((int(m[2]), -int(m[3]), -int(m[1]), name) for name in names if (m := _PART.fullmatch(name)))
        live: list[tuple[int, int, int, str]] = []
        for first, last, size, name in found:
            # Parts are nested or apart, so one that is covered follows the one that covers it.
            if (not live or -last > live[-1][2]) and self._complete(name):
                live.append((-size, first, -last, name))
        return live

    def _complete(self, name: str) -> bool:
        fs, marker = self._fs(f"{name}/_SUCCESS")
        return fs.exists(marker)

    def read(self) -> DataFrame | None:
        """The current rows; None before the first batch."""
        rows = self.read_parts()
        return None if rows is None else self.merge(rows)

    def read_parts(self) -> DataFrame | None:
        """The rows of all parts, before they are merged."""
        names = [part[3] for part in self.parts()]
        return self._rows(names) if names else None

    def _rows(self, names: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{name}" for name in names))

    def has(self, batch_id: int) -> bool:
        return any(first <= batch_id <= last for _, first, last, _ in self.parts())

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's rows, unless it has been added before."""
        if self.has(batch_id):
            return
        self._write(self.merge(rows), 0, batch_id, batch_id)
        parts = self.parts()
        while len(same := [p for p in parts if p[0] == parts[-1][0]]) >= self.fan:
            self._write(self.merge(self._rows([p[3] for p in same])), same[0][0] + 1, same[0][1], same[-1][2])
            for name in self.own.intersection(p[3] for p in same):
                fs, path = self._fs(name)
                fs.delete(path, True)
            parts = self.parts()

    def _write(self, rows: DataFrame, size: int, first: int, last: int) -> None:
        name = f"size={size}_first={first}_last={last}_{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.path}/{name}")
        self.own.add(name)
