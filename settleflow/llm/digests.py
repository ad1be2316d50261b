"""SHA-256 of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from settleflow.llm.storage import shuffle_parts

PIECE_BYTES = 1 << 20  # neighbouring rows are joined up to this size before their group comes together


def joined_digests(rows: DataFrame, keys: list[str], separator: str) -> DataFrame:
    """Digest of the ``text`` values of each group, in the order of ``place`` (bigint), with a separator between them.

    ``keys`` are bigint columns.  Returns them and ``sha256``.  Tasks hold one
    piece of a text at a time, and each piece is one row, so groups may be of any
    size.  Ties in ``place`` are in any order.
    """
    schema = ", ".join(f"{k} long" for k in keys)
    sorting, glue = [*keys, "place"], separator.encode()

    def columns(batch: pa.RecordBatch, *last: str) -> Iterator[tuple]:
        return zip(zip(*(batch[k].to_pylist() for k in keys), strict=True), *(batch[c].to_pylist() for c in last), strict=True)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now, first, parts, size = [], None, None, [], 0
        for batch in batches:
            for key, place, text in columns(batch, "place", "text"):
                data = text.encode()
                if key != now or size > PIECE_BYTES:
                    if parts:
                        done.append((*now, first, glue.join(parts)))
                    now, first, parts, size = key, place, [], 0
                parts.append(data)
                size += len(data)
            if sum(len(d[-1]) for d in done) > PIECE_BYTES or len(done) > 10_000:
                yield _batch(done, [*keys, "place", "piece"])
                done = []
        if parts:
            done.append((*now, first, glue.join(parts)))
        if done:
            yield _batch(done, [*keys, "place", "piece"])

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for key, piece in columns(batch, "piece"):
                if key != now:
                    if digest:
                        done.append((*now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256(piece)
                else:
                    digest.update(glue)
                    digest.update(piece)
            if done:
                yield _batch(done, [*keys, "sha256"])
        if digest:
            yield _batch([(*now, digest.hexdigest())], [*keys, "sha256"])

    spread = rows.select(*sorting, "text").repartitionByRange(shuffle_parts(rows.sparkSession), *sorting).sortWithinPartitions(*sorting)
    joined = spread.mapInArrow(pieces, f"{schema}, place long, piece binary")
    return joined.repartition(*keys).sortWithinPartitions(*sorting).mapInArrow(digests, f"{schema}, sha256 string")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.binary() if n == "piece" else pa.string() if n == "sha256" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
