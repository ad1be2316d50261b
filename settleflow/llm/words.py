"""Words of texts as 64-bit hashes, computed for many texts at a time.

A word is a run of characters other than space, tab and line breaks
(``[^\\x20\\x09-\\x0D]+``).  A-Z are lower-cased, other letters are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MIX = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 1 << 20  # texts are hashed together up to this many bytes


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def joined(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring words; of the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    total = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        total = total * MIX + hashes[i : len(hashes) - length + 1 + i]
    return mixed(total)


class WordHasher:
    """Hashes words with a polynomial over their bytes, for a whole buffer at once.

    The hash of a word is the sum of code(byte) * BASE**position, read from
    running sums over the buffer and divided by BASE**start, so that it does not
    depend on where the word stands.
    """

    def __init__(self):
        codes = mixed(np.arange(1, 257, dtype=np.uint64) * MIX)
        codes[65:91] = codes[97:123]  # A-Z count as a-z
        self.codes = codes
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            base = int(MIX)
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(base, -1, 1 << 64)
            self.inverses = np.cumprod(steps, dtype=np.uint64)

    def hashes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every word in a buffer of bytes."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        self._grow(len(data) + 1)
        blank = np.concatenate([[True], self.space[data], [True]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=sums[1:])
        return starts, mixed((sums[ends] - sums[starts]) * self.inverses[starts])

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Word hashes of each text of an Arrow string column, in order; a null text has none."""
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        buffer = column.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
            yield from self._chunk(data, offsets[first : last + 1])
            first = last

    def _chunk(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        # A blank between texts keeps the last word of one apart from the first of the next.
        part = np.insert(data[offsets[0] : offsets[-1]], offsets[1:-1] - offsets[0], 32)
        bounds = offsets - offsets[0] + np.arange(len(offsets))
        starts, hashes = self.hashes(part)
        cuts = np.searchsorted(starts, bounds)
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield hashes[begin:end]
