"""A two-word language model held in a log-frequency Bloom filter.

Counts of neighbouring words are rounded down to a short scale and written to
the filter as one entry for each step up to the count, so the count of a pair
is read back by probing step after step until one is missing.  The filter takes
about ten bits a step, however long the words are.

For a word w after h, the probability is
``WEIGHT * count(h w) / count(h) + (1 - WEIGHT) * (count(w) + 1) / (N + V + 1)``
and a text's probability is the mean of that model's and of the single-word
model's, so a text of unseen pairs scores about as the latter.

The filter grows with the corpus.  It is cut by the second word into parts, the
more the longer the texts are, and texts are scored in as many passes as it takes
to broadcast no more than ``PASS_BYTES`` at a time.  Since each word's term needs
one part only, passes add up to the same score.  The counts of the first words, of
which every counted word is one, are in a filter of their own.  If that exceeds
``PASS_BYTES`` too, passes before the others look them up part by part.  Within a
pass, tables go out in pieces of about ``PIECE_BYTES``, so Spark's driver never
holds more than one of them.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settleflow.llm.storage import packed, prepared, shuffle_parts, stored, unpacked
from settleflow.llm.words import WordHasher, mixed

WEIGHT = 0.3
PASS_BYTES = 256 << 20
PIECE_BYTES = 32 << 20
TEXT_BYTES = 32 << 20  # for each part of the filter, of which there are a power of two and 16 at least
BITS_PER_ENTRY = 10
PROBES = 4
TOKENS_AT_ONCE = 1_000_000  # that a task holds before it counts them
END = np.uint64(0x5851F42D4C957F2D)  # the token that ends a text, and stands before its first word
STEPS = np.unique(np.floor(2 ** (np.arange(0, 124) / 2)).astype(np.int64))

COUNT = np.dtype([("key", "<u8"), ("count", "<u4")])
TABLE = "pair boolean, bucket int, n long, total long, keys binary, counts binary, contexts binary"


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of the rows that are not ``held_out``.

    Returns a row for each row of ``docs``: doc_id, held_out, n_tokens (words
    and one end), n_known (tokens seen in training), train_tokens, base_score
    (log10 probability with single words) and score (with the model).  Null
    texts are empty; they still have an end.  A null ``held_out`` counts as
    true.  Other columns are ignored.  Without training rows every token is
    unseen.  Scores of long texts are sums, not means.
    """
    spark = prepared(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col("text").cast("string").alias("text"))
    training = rows.where("not held_out").select("text")
    length = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, (length // TEXT_BYTES).bit_length())
    parts = shuffle_parts(spark)
    per_group = -(-16 * parts // 2**bits)
    buckets = per_group << bits
    counts = training.mapInArrow(_count(buckets, bits), "pair boolean, bucket int, records binary")
    tables = stored(counts.repartition(parts, "bucket", "pair").mapInArrow(_total(), TABLE), "ngrams")
    known = tables.where("not pair").agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, types = int(known[0]), int(known[1])
    size = F.length("keys") + F.coalesce(F.length("counts"), F.lit(0))
    group = F.floor(F.col("bucket") / per_group)
    found = tables.groupBy(group.alias("g")).agg(F.sum(size), F.coalesce(F.sum(F.length("contexts")), F.lit(0))).collect()
    sizes, context_sizes = ([{r["g"]: r[i] for r in found}.get(g, 0) for g in range(2**bits)] for i in (1, 2))
    passes, context_passes = _runs(sizes, range(2**bits), PASS_BYTES), _runs(context_sizes, range(2**bits), PASS_BYTES)

    def shared(table: DataFrame, sizes: list[int], groups: list[int], made) -> list:
        """What ``made`` makes of the tables of some parts, broadcast in pieces."""
        pieces = _runs(sizes, groups, PIECE_BYTES)
        return [spark.sparkContext.broadcast(made(table.where(group.between(p[0], p[-1])).collect())) for p in pieces]

    scored = rows.select("doc_id", "held_out", "text", F.lit(None).cast("binary").alias("after"), *(F.lit(0).cast(t).alias(c) for c, t in SUMS.items()))
    schema = "doc_id " + dict(rows.dtypes)["doc_id"] + ", held_out boolean, text string, after binary, " + ", ".join(f"{c} {t}" for c, t in SUMS.items())
    first_words = tables.where("not pair").select("bucket", F.col("contexts").alias("keys"))
    for groups in context_passes:
        contexts = shared(first_words, context_sizes, groups, lambda part: _filter(part, buckets))
        if len(context_passes) > 1:
            scored = stored(scored.mapInArrow(_look_up(contexts), schema), "contexts")
            _destroy(contexts)
            contexts = []
    for groups in passes:
        model = shared(tables.drop("contexts"), sizes, groups, lambda part: _model(part, buckets))
        scored = scored.mapInArrow(_score(model, contexts, (groups[0], groups[-1]), bits, tokens + types + 1), schema)
        if groups is not passes[-1]:
            scored = stored(scored, "scores")
            _destroy(model)
    high, low = F.greatest("base_score", "pair_score"), F.least("base_score", "pair_score")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        (high + F.log10((1 + F.pow(F.lit(10.0), low - high)) / 2)).alias("score"),
    )


SUMS = {"n_tokens": "long", "n_known": "long", "base_score": "double", "pair_score": "double"}


def _runs(sizes: list[int], parts: Iterable[int], most: int) -> list[list[int]]:
    """Neighbouring parts in runs of at most ``most`` bytes; a larger part is alone."""
    runs, size = [[]], 0
    for part in parts:
        size += sizes[part]
        if runs[-1] and size > most:
            runs.append([])
            size = sizes[part]
        runs[-1].append(part)
    return runs


def _destroy(broadcasts: list) -> None:
    for each in broadcasts:
        each.destroy()


def _model(part: list, buckets: int) -> dict:
    """Exact counts of words, and the filter of the pairs that they end."""
    words = sorted((r for r in part if not r["pair"]), key=lambda r: r["bucket"])
    return {
        "keys": np.frombuffer(b"".join(r["keys"] for r in words), np.uint64),
        "counts": np.frombuffer(b"".join(r["counts"] for r in words), np.int64),
        "pairs": _filter([r for r in part if r["pair"]], buckets),
    }


def _tokens(hasher: WordHasher, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a column of texts, the one before each, and where each text ends."""
    parts = []
    for hashes in hasher.texts(column):
        parts += [hashes, np.array([END])]
    tokens = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    ends = np.cumsum([len(a) + 1 for a in parts[::2]]).astype(np.int64)
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return tokens, before, ends


def _pair_keys(before: np.ndarray, tokens: np.ndarray, bits: int) -> np.ndarray:
    """Hash of each pair, whose first ``bits`` are those of the second word."""
    rest = np.uint64(64 - bits)
    return (tokens >> rest << rest) | (mixed(before * np.uint64(3) + tokens) >> np.uint64(bits))


def _counts(parts: list[np.ndarray]) -> np.ndarray:
    """How often each key occurs in ``parts``, which are emptied."""
    keys = np.concatenate(parts)
    parts.clear()
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    out = np.empty(len(first), COUNT)
    out["key"], out["count"] = keys[first], np.diff(first, append=len(keys))
    return out


def _count(buckets: int, bits: int):
    """Words and pairs of a task, counted before they are shuffled."""

    def count(batches):
        hasher, words, pairs, size = WordHasher(), [], [], 0

        def dealt():
            for pair, parts in ((False, words), (True, pairs)):
                for batch in packed([_counts(parts)], "key", buckets):
                    yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(pair), batch.num_rows), *batch.columns], ["pair", "bucket", "records"])

        for batch in batches:
            tokens, before, _ = _tokens(hasher, batch["text"])
            words.append(tokens)
            pairs.append(_pair_keys(before, tokens, bits))
            size += len(tokens)
            if size > TOKENS_AT_ONCE:
                yield from dealt()
                size = 0
        if size:
            yield from dealt()

    return count


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.bool_(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    names = ["pair", "bucket", "n", "total", "keys", "counts", "contexts"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def _total():
    """Add up the counts of each bucket: exact words with their filter, and the filter of the pairs."""

    def total(batches):
        found = {}
        for batch in batches:
            for pair, bucket, records in zip(*(batch[c].to_pylist() for c in ("pair", "bucket", "records")), strict=True):
                found.setdefault((pair, bucket), []).append(np.frombuffer(records, COUNT))
        for pair, bucket in list(found):
            records = np.concatenate(found.pop((pair, bucket)))
            records = records[np.argsort(records["key"])]
            first = np.flatnonzero(np.concatenate([[True], records["key"][1:] != records["key"][:-1]]))
            keys, times = records["key"][first], np.add.reduceat(records["count"].astype(np.int64), first)
            if pair:
                yield _rows([(True, bucket, len(keys), int(times.sum()), _bits(keys, times), None, None)])
            else:
                yield _rows([(False, bucket, len(keys), int(times.sum()), keys.tobytes(), times.tobytes(), _bits(keys, times))])

    return total


def _places(keys: np.ndarray, step: int, probe: int) -> np.ndarray:
    return mixed(keys + np.uint64((step * PROBES + probe + 1) * 0xD1B54A32D192ED03 % 2**64))


def _bits(keys: np.ndarray, times: np.ndarray) -> bytes:
    """A Bloom filter holding each key once for every step up to its count."""
    steps = np.searchsorted(STEPS, times, "right")
    bits = np.zeros(-(-int(steps.sum()) * BITS_PER_ENTRY // 8) * 8, bool)
    for step in range(int(steps.max())):
        reached = keys[steps > step]
        for probe in range(PROBES):
            bits[_places(reached, step, probe) % np.uint64(len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _filter(rows: list, buckets: int) -> dict:
    """The filters of many buckets as one run of bytes with their offsets."""
    starts, sizes = np.zeros(buckets, np.uint64), np.zeros(buckets, np.uint64)
    at = 0
    for row in rows:
        starts[row["bucket"]], sizes[row["bucket"]] = at, 8 * len(row["keys"])
        at += 8 * len(row["keys"])
    return {"bits": np.frombuffer(b"".join(r["keys"] for r in rows), np.uint8), "starts": starts, "sizes": sizes}


def _steps(tables: list[dict], keys: np.ndarray) -> np.ndarray:
    """How many steps of each key the filter holds; a key's bucket is in one of its pieces at most."""
    return sum((_steps_in(table, keys) for table in tables), np.zeros(len(keys), np.int64))


def _steps_in(table: dict, keys: np.ndarray) -> np.ndarray:
    steps = np.zeros(len(keys), np.int64)
    buckets = np.uint64(len(table["sizes"]))
    owner = (((keys >> np.uint64(32)) * buckets) >> np.uint64(32)).astype(np.int64)
    left = np.flatnonzero(table["sizes"][owner] > 0)
    step = 0
    while len(left) and step < len(STEPS):
        for probe in range(PROBES):
            own = owner[left]
            place = table["starts"][own] + _places(keys[left], step, probe) % table["sizes"][own]
            left = left[(table["bits"][place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0]
        step += 1
        steps[left] = step
    return steps


def _look_up(shared: list):
    """Add the steps of the word before each token, a byte each, where the filter at hand holds it."""

    def look_up(batches):
        contexts, hasher = [s.value for s in shared], WordHasher()
        for batch in batches:
            _, before, ends = _tokens(hasher, batch["text"])
            types, place = np.unique(before, return_inverse=True)
            after = _steps(contexts, types).astype(np.uint8)[place] + _joined(batch["after"], len(before))
            parts = [after[start:end].tobytes() for start, end in zip([0, *ends[:-1]], ends, strict=True)] if len(ends) else []
            yield batch.set_column(batch.schema.get_field_index("after"), "after", pa.array(parts, pa.binary()))

    return look_up


def _joined(column: pa.Array, count: int) -> np.ndarray:
    """The bytes of a column's values end to end; zeros if they are null."""
    found = np.frombuffer(b"".join(v for v in column.to_pylist() if v is not None), np.uint8)
    return found if len(found) else np.zeros(count, np.uint8)


def _score(shared: list, shared_contexts: list, groups: tuple[int, int], bits: int, all_tokens: int):
    """Add the terms of the words whose part of the model, from the first of ``groups`` to the last, is at hand."""

    def score(batches):
        model, contexts, hasher = [s.value for s in shared], [s.value for s in shared_contexts], WordHasher()
        pairs_seen = [m["pairs"] for m in model]
        for batch in batches:
            tokens, before, ends = _tokens(hasher, batch["text"])
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            group = (tokens >> np.uint64(64 - bits)).astype(np.int64)
            own = (group >= groups[0]) & (group <= groups[1])
            types, place = np.unique(tokens, return_inverse=True)
            counts = np.zeros(len(types), np.int64)
            for part in model:
                if len(part["keys"]):
                    at = np.minimum(np.searchsorted(part["keys"], types), len(part["keys"]) - 1)
                    counts += np.where(part["keys"][at] == types, part["counts"][at], 0)
            share = (counts + 1) / all_tokens
            single = np.log10(share)[place]
            # A context's count is rounded up and a pair's down, so shares after a word add up to one at most.
            if contexts:
                after = _steps(contexts, types)[np.searchsorted(types, before)]
            else:
                after = _joined(batch["after"], len(tokens)).astype(np.int64)
            fits = np.flatnonzero(own & (after > 0))
            pairs = np.zeros(len(tokens))
            steps = _steps(pairs_seen, _pair_keys(before[fits], tokens[fits], bits))
            seen = steps > 0
            pairs[fits[seen]] = STEPS[steps[seen] - 1] / (STEPS[np.minimum(after[fits[seen]], len(STEPS) - 1)] - 1)
            mixture = np.where(after > 0, np.log10(WEIGHT * np.minimum(pairs, 1) + (1 - WEIGHT) * share[place]), single)
            terms = (np.ones(len(tokens)), (counts > 0)[place], single, mixture)
            sums = [np.add.reduceat(np.where(own, t, 0), starts) if len(starts) else np.zeros(0) for t in terms]
            columns = [batch[c] for c in ("doc_id", "held_out", "text", "after")]
            for (name, kind), value in zip(SUMS.items(), sums, strict=True):
                total = batch[name].to_numpy(zero_copy_only=False) + value
                columns.append(pa.array(total.astype(np.int64) if kind == "long" else total))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "text", "after", *SUMS])

    return score
