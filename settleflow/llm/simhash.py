"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints within three bits of each other meet at a fingerprint that is
one bit from one of them and at most two bits from the other.  So every
fingerprint emits all its variants within half the radius, equal variants are
brought together, and the fingerprints that meet there are linked.

A variant is the fingerprint XOR a mask, and a task holds the variants with the
same top bits of ``CELL`` times the variant in GF(2).  The cell of a variant is
therefore the cell of the fingerprint XOR that of the mask: a fingerprint travels
once to each cell that its variants fall in, and they are spelled out there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.components import connected_components
from settleflow.llm.storage import prepared, stored

BITS = 64
SHINGLE = 3
SEED = 42
RADIUS = 3
CHUNK_WORDS = 1 << 16  # shingles of a long text are counted in steps of this size
VARIANTS_PER_CELL = 1 << 22  # on average; a task holds one cell at a time
LEAST_CELLS = 64
SPACES = bytes([9, 10, 11, 12, 13])


def simhash(text: str | None) -> int:
    """Fingerprint of a text: the bits set in over half the hashes of its three-word shingles.

    A-Z are lower-cased, words are runs of characters other than ASCII blanks,
    and repeated shingles count each time.  Fewer words make one shingle; a
    text without words has fingerprint 0.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower()  # bytes.lower() changes A-Z only
    words = data.translate(bytes.maketrans(SPACES, b" " * len(SPACES))).split(b" ")
    words = [w for w in words if w]
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(SHINGLE, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), CHUNK_WORDS):
        cuts = zip(starts[i : i + CHUNK_WORDS], ends[i : i + CHUNK_WORDS], strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in cuts), ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, bits) of every document with a doc_id; ``bits`` is the fingerprint as a signed bigint."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py()) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits)], ["doc_id", "bits"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def masks() -> tuple[np.ndarray, np.ndarray]:
    """Masks of the variants, and whether each flips one bit at most.

    Of three differing bits, two lie in the same half.  Flipping those two in
    one fingerprint and the third in the other makes them equal, so pairs of bits
    from different halves are not needed.
    """
    one = [1 << i for i in range(BITS)]
    two = [a | b for half in (one[:32], one[32:]) for i, a in enumerate(half) for b in half[:i]]
    return np.array([0, *one, *two], np.uint64), np.arange(1 + len(one) + len(two)) <= len(one)


def cells(values: np.ndarray, bits: int) -> np.ndarray:
    """Cell of each value, linear in its bits: cells(a ^ b) == cells(a) ^ cells(b)."""
    mixed = np.zeros_like(values)
    for shift in (0, 7, 13, 22, 29, 37, 43, 51, 58):
        mixed ^= (values << np.uint64(shift)) | (values >> np.uint64(BITS - shift)) if shift else values
    return (mixed >> np.uint64(BITS - bits)).astype(np.int64)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each connected value to the smallest value of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        least = np.minimum(label[left], label[right])
        for end in (left, right):
            np.minimum.at(label, label[end], least)
            np.minimum.at(label, end, least)
        label = label[label]
        if np.array_equal(label, before):
            break
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def met(values: np.ndarray, cell: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints whose variants in ``cell`` are equal.

    At one variant, every fingerprint within one bit of it is within the radius
    of all others there.  Linking all to one of those keeps every component and
    makes no more links than variants.
    """
    flips, near = masks()
    owner = cells(flips, bits)
    order = np.argsort(owner, kind="stable")
    flips, near, owner = flips[order], near[order], owner[order]
    wanted = cells(values, bits) ^ cell
    first, last = np.searchsorted(owner, wanted), np.searchsorted(owner, wanted, "right")
    size = last - first
    source = np.repeat(np.arange(len(values)), size)
    mask = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + first[source]
    variant, close = values[source] ^ flips[mask], near[mask]
    order = np.lexsort((~close, variant))  # at each variant, fingerprints within one bit come first
    variant, close, source = variant[order], close[order], source[order]
    begins = np.concatenate([[True], variant[1:] != variant[:-1]]) if len(variant) else np.zeros(0, bool)
    head = np.flatnonzero(begins)[np.cumsum(begins) - 1] if len(variant) else np.zeros(0, np.int64)
    linked = ~begins & close[head]
    a, b = values[source[linked]], values[source[head[linked]]]
    apart = np.bitwise_count(a ^ b)
    return _forest(a[apart <= RADIUS], b[apart <= RADIUS])


def near_fingerprints(values: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``bits`` of ``values`` within the radius."""
    flips, _ = masks()
    bits = max(LEAST_CELLS - 1, values.count() * len(flips) // VARIANTS_PER_CELL).bit_length()

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.unique(cells(flips, bits))
        for batch in batches:
            found = batch["bits"].to_numpy().view(np.uint64)
            goals = cells(found, bits)[:, None] ^ reached
            order = np.argsort(goals, axis=None, kind="stable")
            sent, goals = np.repeat(found, len(reached))[order], goals.ravel()[order]
            starts = np.flatnonzero(np.concatenate([[True], goals[1:] != goals[:-1]])) if len(goals) else []
            packs = [p.tobytes() for p in np.split(sent, starts[1:])] if len(goals) else []
            yield pa.RecordBatch.from_arrays([pa.array(goals[starts], pa.int64()), pa.array(packs, pa.binary())], ["cell", "found"])

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(cell, packs):
            a, b = met(np.frombuffer(b"".join(packs), np.uint64), cell, bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        cell, packs = None, []
        for batch in batches:
            for now, pack in zip(batch["cell"].to_pylist(), batch["found"].to_pylist(), strict=True):
                if now != cell and packs:
                    yield links(cell, packs)
                    packs = []
                cell = now
                packs.append(pack)
        if packs:
            yield links(cell, packs)

    return values.mapInArrow(deal, "cell long, found binary").repartition("cell").sortWithinPartitions("cell").mapInArrow(meet, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose fingerprints are linked at three bits or fewer.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that links reach.  Null and blank texts have fingerprint 0
    and are linked like any other.  Rows without a doc_id are left out; a repeated
    doc_id gives a row each time.
    """
    prepared(docs.sparkSession)
    found = stored(fingerprints(docs), "fingerprints")
    distinct = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    nodes = connected_components(near_fingerprints(distinct.select("bits"))).withColumnsRenamed({"node": "bits"})
    groups = distinct.join(nodes, "bits", "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = groups.join(least, "component").select("bits", "component_id")
    return found.join(labels, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
