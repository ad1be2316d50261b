"""Exact search for the vectors with the largest inner products.

Vectors are kept in blocks, each with its own grid: every component is also
stored as the number of the grid cell it falls in.  The cells of a block give
bounds on its scores with many queries at once.  Exact vectors are read only
where the bound allows a place among the best k that the task has found so far.
The best of all tasks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settleflow.llm.storage import prepared, shuffle_parts

CELLS = 256
BLOCK_ROWS = 4096
QUERY_ROWS = 16384  # queries that meet a block at a time
QUERIES_AT_ONCE = 512
PAIRS_AT_ONCE = 1 << 16  # scores that are computed exactly at a time
WIDE = 1 << 24  # vectors with a larger component are in blocks of their own
MOST = (1 << 63) - 1  # largest score that a result can hold

BLOCK = "block long, size int, ids binary, vectors binary, cells binary, low binary, width binary"


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``, by inner product.

    Both have an id (bigint) and a vector (array of bigint).  Returns query_id,
    rank (from 1), vec_id and score; equal scores rank by smaller id.  A row
    with the query's own id is not its result.  Null ids, null vectors and
    null components keep a row out.  Components may be of any size; a score
    beyond 64 bits counts as the nearest number that fits.  Vectors are
    compared with those of the same length.  Repeated ids in ``queries`` count
    once; repeated rows of ``vectors`` each take a rank.
    """
    spark = prepared(vectors.sparkSession)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BLOCK_ROWS))
    usable = "id is not null and vector is not null and forall(vector, x -> x is not null)"
    vectors, queries = vectors.select("id", "vector").where(usable), queries.select("id", "vector").where(usable)
    groups = -(-max(1, queries.count()) // QUERY_ROWS)
    copies = max(1, shuffle_parts(spark) // groups)
    asked = queries.dropDuplicates(["id"]).repartition(groups, "id").mapInArrow(_blocks(QUERY_ROWS), BLOCK)
    asked = asked.select("size", F.col("block").alias("asked"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    asked = asked.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    held = vectors.mapInArrow(_blocks(BLOCK_ROWS), BLOCK).withColumn("spread", F.pmod(F.xxhash64("ids"), F.lit(copies)).cast("int"))
    held = held.withColumn("asked", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    # A number of tasks that follows from the work: blocks are small, but each meets many queries.
    held = held.repartition(groups * copies, "asked", "spread")
    met = held.join(asked, ["asked", "size", "spread"])
    found = met.select("size", "ids", "vectors", "cells", "low", "width", "query_ids", "queries").mapInArrow(
        _search(k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(rows: int):
    """Pack vectors of equal length into blocks with their grids."""

    def pack(parts, kind):
        size = len(parts[0][1][0])
        ids = np.concatenate([p[0] for p in parts])
        values = np.concatenate([p[1] for p in parts])
        low = values.min(axis=0).astype(float) if size else np.zeros(0)
        width = np.maximum((values.max(axis=0) - low + 1) / CELLS, 1e-9) if size else np.zeros(0)
        cells = np.clip((values - low) / width, 0, CELLS - 1).astype(np.uint8)
        blobs = [pa.array([v.tobytes()], pa.binary()) for v in (ids, values.astype(kind), cells, low, width)]
        head = [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([size], pa.int32())]
        return pa.RecordBatch.from_arrays([*head, *blobs], ["block", "size", "ids", "vectors", "cells", "low", "width"])

    def blocks(batches):
        waiting = {}
        for batch in batches:
            ids, column = batch["id"].to_numpy(), batch["vector"]
            lengths = column.value_lengths().to_numpy()
            flat, starts = column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)])
            for size in np.unique(lengths):
                same = np.flatnonzero(lengths == size)
                values = flat[starts[same][:, None] + np.arange(size)].astype(np.int64)
                wide = ((values > WIDE) | (values < -WIDE)).any(axis=1)
                for kind, own in ((np.int32, ~wide), (np.int64, wide)):
                    if not own.any():
                        continue
                    parts = waiting.setdefault((int(size), kind), [])
                    parts.append((ids[same[own]], values[own]))
                    if sum(len(p[0]) for p in parts) >= rows:
                        yield pack(waiting.pop((int(size), kind)), kind)
        for (_, kind), parts in waiting.items():
            yield pack(parts, kind)

    return blocks


def _vectors(data: bytes, count: int, size: int) -> np.ndarray:
    """The vectors of a block, which has 8 bytes for each component if some are wide, and 4 otherwise."""
    kind = np.int64 if len(data) > 4 * count * size else np.int32
    return np.frombuffer(data, kind).reshape(count, size).astype(np.int64)


def _products(queries: np.ndarray, vectors: np.ndarray, exact: bool) -> np.ndarray:
    """Inner product of each query with the vector beside it; ``exact`` says that no sum can leave 64 bits."""
    if exact:
        return np.einsum("ij,ij->i", queries, vectors)
    pairs = zip(queries.tolist(), vectors.tolist(), strict=True)
    return np.array([max(-MOST - 1, min(MOST, sum(map(int.__mul__, x, y)))) for x, y in pairs], np.int64)


class Best:
    """The best ``k`` scores of each query of a block, and whose they are, best first."""

    def __init__(self, names: np.ndarray, k: int):
        self.names, self.k = names, k
        self.scores, self.ids = (np.zeros((len(names), k), np.int64) for _ in range(2))
        self.count = np.zeros(len(names), np.int64)  # places taken

    def enter(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Let more scores compete; ``query`` is the place of each one's query in the block."""
        asked = np.unique(query)
        row, place = np.nonzero(np.arange(self.k) < self.count[asked, None])
        query = np.concatenate([query, asked[row]])
        scores = np.concatenate([scores, self.scores[asked[row], place]])
        ids = np.concatenate([ids, self.ids[asked[row], place]])
        order = np.lexsort((ids, ~scores, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, place = (v[place < self.k] for v in (order, query, place))
        self.scores[query, place], self.ids[query, place] = scores[order], ids[order]
        self.count[asked] = np.bincount(query, minlength=len(self.names))[asked]


def _search(k: int):
    """The best ``k`` of all blocks that a task reads, for each query."""

    def search(batches):
        found = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                key = row["size"], row["query_ids"]
                if key not in found:
                    found[key] = Best(np.frombuffer(row["query_ids"], np.int64), k)
                _compare(found[key], row)
        for best in found.values():
            for at in range(0, len(best.names), BLOCK_ROWS):
                part = slice(at, at + BLOCK_ROWS)
                full = np.arange(k) < best.count[part, None]
                columns = np.repeat(best.names[part], best.count[part]), best.ids[part][full], best.scores[part][full]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return search


def _compare(best: Best, row: dict) -> None:
    """Let the vectors of a block compete for the best places of a block of queries."""
    k, ids = best.k, np.frombuffer(row["ids"], np.int64)
    vectors, queries = _vectors(row["vectors"], len(ids), row["size"]), _vectors(row["queries"], len(best.names), row["size"])
    low, width = np.frombuffer(row["low"]), np.frombuffer(row["width"])
    reach = np.abs(vectors.astype(float)).max(axis=0, initial=0)
    largest = np.abs(queries.astype(float)) @ reach
    exact = largest.max(initial=0) < MOST / 2
    kind = np.float32 if exact else np.float64
    cells = np.frombuffer(row["cells"], np.uint8).reshape(vectors.shape).T.astype(kind)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(start, start + QUERIES_AT_ONCE)
        asked = queries[part].astype(float)
        # A score is middle + about, give or take half a cell and rounding.
        middle, about = asked @ (low + width / 2), (asked * width).astype(kind) @ cells
        reached = np.abs(asked) @ width
        slack = reached * (0.5 + CELLS * (row["size"] + 4) * 2.0**-23) + 1e-6 + 1e-12 * largest[part]
        taken = best.count[part] == k
        least = np.where(taken, best.scores[part, -1].astype(float), -np.inf)
        if len(ids) > k and not taken.all():
            # The query itself may be among the best k + 1.
            kth = np.partition(about, -k - 1, axis=1)[:, -k - 1] + middle - slack
            least = np.maximum(least, kth)
        # Scores beyond 64 bits tie at the ends.
        least = np.where(least <= -(2.0**63), -np.inf, np.minimum(least, 2.0**63))
        bound = np.nextafter((least - middle - slack).astype(kind), kind(-np.inf))
        query, at = np.divmod(np.flatnonzero(about >= bound[:, None]), max(1, len(ids)))
        other = ids[at] != best.names[part][query]
        query, at = query[other] + start, at[other]
        for first in range(0, len(query), PAIRS_AT_ONCE):
            x, y = query[first : first + PAIRS_AT_ONCE], at[first : first + PAIRS_AT_ONCE]
            best.enter(x, _products(queries[x], vectors[y], exact), ids[y])
