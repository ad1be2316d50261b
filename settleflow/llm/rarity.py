"""How often hashed items occur in a corpus, as a table of fixed size.

Every item counts into one of ``2**bits`` cells, so a cell is never below the
true count of an item in it.  The table takes 4 MB for any corpus, 16 MB with 22
bits, and may be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 20
SLICES = 64


def cells(items: np.ndarray, bits: int = BITS) -> np.ndarray:
    return (items >> np.uint64(64 - bits)).astype(np.int64)


def count_rows(totals: np.ndarray) -> pa.RecordBatch:
    """A task's counts as rows of (slice, counts)."""
    parts = totals.astype(np.uint32).reshape(SLICES, -1)
    return pa.RecordBatch.from_arrays(
        [pa.array(range(SLICES), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["slice", "counts"]
    )


def counted(df: DataFrame, items: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """Counts over all rows of ``df``; ``items`` yields the hashed items of a partition's batches."""

    def count(batches):
        totals = np.zeros(1 << BITS, np.int64)
        waiting, size = [], 0
        for part in items(batches):
            waiting.append(part)
            size += len(part)
            if size > 1 << 18:
                totals += np.bincount(cells(np.concatenate(waiting)), minlength=1 << BITS)
                waiting, size = [], 0
        if size:
            totals += np.bincount(cells(np.concatenate(waiting)), minlength=1 << BITS)
        yield count_rows(totals)

    return summed(df.mapInArrow(count, "slice int, counts binary"))


def summed(rows: DataFrame, bits: int = BITS) -> np.ndarray:
    """Add up the rows that ``count_rows`` made; the sums stay at 2**32 - 1 once they reach it."""

    def add(batches):
        totals = {}
        for batch in batches:
            for key, value in zip(batch["slice"].to_pylist(), batch["counts"], strict=True):
                totals[key] = totals.get(key, 0) + np.frombuffer(value.as_py(), np.uint32).astype(np.int64)
        if totals:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(totals, pa.int32()),
                    pa.array([np.minimum(v, 2**32 - 1).astype(np.uint32).tobytes() for v in totals.values()], pa.binary()),
                ],
                ["slice", "counts"],
            )

    table = np.zeros((SLICES, (1 << bits) // SLICES), np.uint32)
    spread = rows.repartition(SLICES, F.col("slice")).mapInArrow(add, "slice int, counts binary")
    for row in spread.collect():  # at most SLICES rows, 4 bytes for each cell
        table[row["slice"]] = np.frombuffer(row["counts"], np.uint32)
    return table.reshape(-1)
