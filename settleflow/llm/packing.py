"""Fill fixed-length training sequences with documents that resemble each other.

Each document's words are hashed and projected to three numbers, which place it
in a cube.  The documents are sorted along a Hilbert curve through the cube, so
neighbours on the curve have similar words, and their token ids are laid end to
end and cut into sequences.
"""

from __future__ import annotations

import os
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.storage import prepared, shuffle_parts
from settleflow.llm.words import WordHasher, mixed

LENGTH = 4096
AXES = 3
BITS = 10  # of each axis
WIDER = 4  # packing partitions hold so many times the data of others


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Cut the tokens of every row of ``docs`` (doc_id, text) into sequences of ``length``.

    ``tokenizer`` is a tokenizer file whose words are split at white space;
    ``end_id`` is added to each document, so a null or empty text is one token.
    Returns a row for each piece: doc_id, start (its document's tokens before
    it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id and offset in the sequence.

    Sequences are full, except that the tokens left at the end of a partition
    go into ones whose lengths are powers of two, so nothing is padded.
    ``length`` must be a power of two.  Equal documents stay neighbours;
    repeated rows are packed each time.  Null doc_ids are kept.
    """
    spark = prepared(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    placed = rows.mapInArrow(_place, "doc_id long, text string, curve long")
    # Each partition encodes its own words once, so a few large ones do less work than many small ones.
    parts = max(1, shuffle_parts(spark) // WIDER)
    ordered = placed.repartitionByRange(parts, "curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ordered.withColumn("part", F.spark_partition_id()).mapInArrow(_pack(vocabulary, end_id, length), schema)


def _place(batches):
    hasher = WordHasher()
    for batch in batches:
        points = np.zeros((batch.num_rows, AXES))
        for i, hashes in enumerate(hasher.texts(batch["text"])):
            if len(hashes):
                for axis in range(AXES):
                    ones = int(((hashes >> np.uint64(20 + axis)) & np.uint64(1)).sum())
                    points[i, axis] = (2 * ones - len(hashes)) / len(hashes)
        cells = ((1 + np.tanh(3 * points)) / 2 * ((1 << BITS) - 1)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], pa.array(hilbert(cells, BITS))], ["doc_id", "text", "curve"])


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (non-negative integers) along a Hilbert curve."""
    x = cells.T.copy()
    axes = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns of the curve, from large cubes to small ones
        below = bit - 1
        for i in range(axes):
            inside = (x[i] & bit) > 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(inside, below, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> shift) & 1 > 0, (1 << shift) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for i in range(axes):
            place = (place << 1) | ((x[i] >> shift) & 1)
    return place


class WordIds(dict):
    """Token ids of words as bytes, each word encoded once; emptied past ``limit`` words.

    Most words are letters with full stops or commas after them.  The tokenizer
    splits these at the same place, so the letters are looked up on their own,
    and words of letters go straight to its merge model.
    """

    def __init__(self, vocabulary: str, limit: int = 2_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.limit, self.letters = Tokenizer.from_str(vocabulary), limit, {}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.symbols = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        stem = text.rstrip(".,")
        stem = stem.lower() if stem.isascii() else self.tokenizer.normalizer.normalize_str(stem)
        if stem.isalpha():
            ids = self.letters.get(stem)
            if ids is None:
                symbols = stem.encode("utf-8").decode("latin-1").translate(self.symbols)
                ids = self.letters[stem] = self._bytes([t.id for t in self.tokenizer.model.tokenize(symbols)])
            if marks := text[len(text.rstrip(".,")) :]:
                ids += self[marks.encode("utf-8")]
        else:
            ids = self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        if len(self) > self.limit:
            self.clear()
            self.letters.clear()
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8").split()))


def _pack(vocabulary, end_id: int, length: int):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches):
        words, end = WordIds(vocabulary.value), np.array([end_id], "<u4").tobytes()
        waiting, held, sequence = [], 0, None  # pieces of the open sequence

        def closed(pieces, size):
            """Rows of one sequence of ``size`` tokens from the front of ``pieces``."""
            nonlocal sequence
            rows, at = [], 0
            while at < size:
                doc, start, ids, total = pieces.pop(0)
                take = min(len(ids) // 4, size - at)
                if take < len(ids) // 4:
                    pieces.insert(0, (doc, start + take, ids[4 * take :], total))
                rows.append((doc, start, take, zlib.crc32(ids[: 4 * take]), total, sequence, at))
                at += take
            sequence += 1
            return rows

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

        for batch in batches:
            rows = []
            for doc, text, part in zip(batch["doc_id"].to_pylist(), batch["text"], batch["part"].to_pylist(), strict=True):
                sequence = part << 40 if sequence is None else sequence
                ids = words.encode(text.as_py()) + end
                waiting.append((doc, 0, ids, len(ids) // 4))
                held += len(ids) // 4
                while held >= length:
                    rows += closed(waiting, length)
                    held -= length
            if rows:
                yield batch_of(rows)
        rows = []
        while held:
            size = 1 << (held.bit_length() - 1)
            rows += closed(waiting, size)
            held -= size
        if rows:
            yield batch_of(rows)

    return pack
