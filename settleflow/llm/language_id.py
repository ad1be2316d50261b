"""Language of every word of a text, from a linear-chain conditional random field.

A word's features are its character n-grams with its start and end marked
(which include its affixes) and the language whose lexicon holds it.  Weights of
features and of the steps from one word's language to the next are learned
together, on labelled texts and on splices of two languages.  The
forward-backward algorithm then gives each word's probabilities, so texts that
switch languages are labelled piece by piece.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settleflow.llm.storage import prepared
from settleflow.llm.words import WordHasher

SAMPLE = 400  # labelled texts of each language to learn from, about
PIECES = 6  # of each of these texts
STEP = 64  # words of a piece; also how many words are scanned at a time
ROUNDS = 60
LEXICON = 5000  # words of each language
GRAMS = (2, 3, 4)
CELLS = 1 << 16  # for the n-grams of each length
UNKNOWN = "und"


def identify(docs: DataFrame, learn: Column) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text, lang).

    The model learns from the text and lang of rows where ``learn`` is true and
    lang is not null: from about ``SAMPLE`` texts of each language, chosen by a
    hash of doc_id.  lang is not used otherwise.  Returns doc_id, lang_pred,
    score (the share of the text's words in that language, by probability) and
    spans (runs of words in one language, each with lang and words).

    ``und`` with score 0 stands for texts that are null or have no letters, and
    for all texts if there is nothing to learn from.  Equal texts get equal
    results.  Repeated rows are answered each time.
    """
    spark = prepared(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), "lang", F.coalesce(learn, F.lit(False)).alias("_learn"))
    model = spark.sparkContext.broadcast(_fitted(rows))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double, spans array<struct<lang: string, words: int>>"
    return rows.select("doc_id", "text", letters.alias("letters")).mapInArrow(_label(model), schema)


def _fitted(rows: DataFrame) -> dict:
    """The model of a bounded sample of labelled texts, learned in a task to spare the memory of the driver."""

    def fit(batches):
        texts, labels = [], []
        for batch in batches:
            texts += [text.encode() for text in batch["text"].to_pylist()]
            labels += batch["lang"].to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(texts, labels))], pa.binary())], ["model"])

    known = rows.where("_learn and lang is not null and text is not null").drop("_learn")
    counts = known.groupBy("lang").count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < F.lit(1_000_000 * SAMPLE)
    sample = known.join(F.broadcast(counts), "lang").where(share).select("lang", "text", "doc_id")
    found = sample.repartition(1).sortWithinPartitions("doc_id", "text").mapInArrow(fit, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else train([], [])


class Features:
    """Words of a buffer of bytes as rows of feature numbers."""

    def __init__(self):
        self.hasher = WordHasher()
        self.codes = np.arange(256, dtype=np.uint32)
        self.codes[65:91] += 32
        self.codes[self.hasher.space] = 0

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Start and hash of each word, where its n-grams begin, and the n-grams' cells."""
        starts, hashes = self.hasher.hashes(data)
        padded = np.concatenate([np.zeros(4, np.uint32), self.codes[data], np.zeros(1, np.uint32)])
        filled = np.concatenate([self.hasher.space[data], [True]])
        blanks = np.flatnonzero(filled)
        lengths = blanks[np.searchsorted(blanks, starts)] - starts + 1  # up to the blank after the word
        first = np.cumsum(lengths) - lengths
        inside = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        at = np.repeat(starts, lengths) + inside + 4
        cells, code = [], padded[at]
        for back in range(1, max(GRAMS)):
            code = code * np.uint32(0x01000193) + padded[at - back] + np.uint32(1)
            if back + 1 in GRAMS:
                cell = ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64) % (CELLS - 1) + 1
                cells.append(np.where(inside >= back - 1, cell, 0) + CELLS * GRAMS.index(back + 1))
        return starts, hashes, first, cells


def _emissions(model: dict, hashes: np.ndarray, first: np.ndarray, cells: list[np.ndarray]) -> np.ndarray:
    """Score of each word in each language."""
    if not len(hashes):
        return np.zeros((0, len(model["langs"])), np.float32)
    total = sum(model["weights"][c] for c in cells)
    return np.add.reduceat(total, first, axis=0) + model["lexicon_weights"][_lexicon(model, hashes)]


def _lexicon(model: dict, hashes: np.ndarray) -> np.ndarray:
    """The language whose lexicon holds each word; the number of languages if none does."""
    if not len(model["words"]):
        return np.full(len(hashes), len(model["langs"]))
    at = np.minimum(np.searchsorted(model["words"], hashes), len(model["words"]) - 1)
    return np.where(model["words"][at] == hashes, model["of"][at], len(model["langs"]))


def train(texts: list[bytes], labels: list[str]) -> dict:
    """Fit the field to labelled texts by gradient ascent on its likelihood."""
    langs = sorted(set(labels))
    rng, features = np.random.default_rng(0), Features()
    size = len(langs)
    model = {
        "langs": langs,
        "weights": np.zeros((CELLS * len(GRAMS), size), np.float32),
        "lexicon_weights": np.zeros((size + 1, size), np.float32),
        "steps": np.zeros((size, size), np.float32),
    }
    pieces, short = [], [[] for _ in langs]
    counts: dict[int, np.ndarray] = {}
    for text, label in zip(texts, labels, strict=True):
        words = text.split()
        own = langs.index(label)
        for at in rng.permutation(max(1, len(words) // STEP))[:PIECES] * STEP:
            piece = words[at : at + STEP]
            if len(piece) == STEP:
                pieces.append((own, piece))
            else:
                short[own] += piece
            for value in features.hasher.hashes(np.frombuffer(b" ".join(piece), np.uint8))[1].tolist():
                counts.setdefault(value, np.zeros(size))[own] += 1
    # Texts shorter than a piece are joined with others of their language; the last piece is filled from the first.
    for own, words in enumerate(short):
        filled = words + (words[:STEP] * STEP)[: -len(words) % STEP]
        pieces += [(own, filled[at : at + STEP]) for at in range(0, len(filled), STEP)]
    words, of = [], []
    for own in range(size):
        known = [(c[own], w) for w, c in counts.items() if c[own] >= 3 and c[own] > 0.9 * c.sum()]
        for _, word in sorted(known, reverse=True)[:LEXICON]:
            words.append(word)
            of.append(own)
    order = np.argsort(np.array(words, np.uint64))
    model["words"], model["of"] = np.array(words, np.uint64)[order], np.array(of, np.int64)[order]
    if not pieces or size < 2:
        return model

    # Half of the sequences switch from one piece to another in the middle.
    sequences, truth = [], []
    for (own, piece), i in zip(pieces, rng.permutation(len(pieces)), strict=True):
        other, rest = pieces[i] if rng.random() < 0.5 else (own, piece)
        cut = int(rng.integers(8, STEP - 8))
        sequences.append(b" ".join(piece[:cut] + rest[cut:]))
        truth.append([own] * cut + [other] * (STEP - cut))
    truth = np.eye(size, dtype=np.float32)[np.array(truth)]
    _, hashes, first, cells = features.words(np.frombuffer(b" ".join(sequences), np.uint8))
    lengths = np.diff(np.append(first, len(cells[0])))
    lexicon = _lexicon(model, hashes)
    moves = np.einsum("btx,bty->xy", truth[:, :-1], truth[:, 1:])
    names = ("weights", "lexicon_weights", "steps")
    sums, squares = ({n: np.zeros_like(model[n]) for n in names} for _ in range(2))
    for turn in range(1, ROUNDS + 1):
        scores = _emissions(model, hashes, first, cells).reshape(len(truth), STEP, size)
        chances, expected = posterior(scores, model["steps"])
        error = (truth - chances).reshape(-1, size)
        grams = np.repeat(error, lengths, axis=0)
        slopes = {
            "weights": np.stack([sum(np.bincount(c, grams[:, y], len(model["weights"])) for c in cells) for y in range(size)], 1),
            "lexicon_weights": np.stack([np.bincount(lexicon, error[:, y], size + 1) for y in range(size)], 1),
            "steps": moves - expected,
        }
        for name, slope in slopes.items():
            slope = slope / len(truth) - 1e-4 * model[name]
            sums[name] = 0.9 * sums[name] + 0.1 * slope
            squares[name] = 0.99 * squares[name] + 0.01 * slope**2
            move = sums[name] / (1 - 0.9**turn) / (np.sqrt(squares[name] / (1 - 0.99**turn)) + 1e-8)
            model[name] = (model[name] + 0.05 * move).astype(np.float32)
        model["weights"][::CELLS] = 0  # n-grams that would reach past a word's start
    return model


def posterior(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label at each place of equally long sequences, and expected moves."""
    count, length, size = scores.shape
    emit, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(steps)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        row = (ahead[:, t - 1] @ move) * emit[:, t]
        ahead[:, t] = row / row.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        row = (back[:, t + 1] * emit[:, t + 1]) @ move.T
        back[:, t] = row / row.sum(axis=1, keepdims=True)
    both = ahead * back
    pairs = ahead[:, :-1, :, None] * move * (emit * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return both / both.sum(axis=2, keepdims=True), pairs.sum(axis=(0, 1))


def chain_posterior(scores: np.ndarray, ends: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probabilities of each word's label in texts of any length.

    ``ends`` says where each text ends in ``scores``.  Texts are cut into blocks
    of ``STEP`` words that are scanned side by side: first for what each block
    makes of any message that enters it, then, with messages passed from block
    to block, for the words.
    """
    size = scores.shape[1]
    lengths = np.diff(ends, prepend=0)
    blocks = -(-lengths // STEP)
    total, first = int(blocks.sum()), np.cumsum(blocks) - blocks
    place = np.arange(len(scores)) - np.repeat(ends - lengths, lengths)
    row, column = np.repeat(first, lengths) + place // STEP, place % STEP
    emit = np.ones((STEP, total, size), np.float32)
    emit[column, row] = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) + 1e-20
    real = np.zeros((STEP, total), bool)
    real[column, row] = True
    move = np.exp(steps - steps.max()).astype(np.float32)

    def scaled(values):
        return values / values.max(axis=-1, keepdims=True)

    through = np.broadcast_to(np.eye(size, dtype=np.float32), (total, size, size)).copy()
    for t in range(STEP):
        on = np.flatnonzero(real[t])
        new = (through[on] @ move) * emit[t, on, None, :]
        through[on] = new / new.max(axis=(1, 2), keepdims=True)
    enter, leave = np.ones((total, size), np.float32), np.ones((total, size), np.float32)
    order = np.argsort(-blocks, kind="stable")
    for k in range(1, int(blocks.max(initial=0))):
        on = first[order[: np.searchsorted(-blocks[order], -k, "left")]] + k
        enter[on] = scaled(np.einsum("bx,bxy->by", enter[on - 1], through[on - 1]))
    last = first + blocks - 1
    for k in range(1, int(blocks.max(initial=0))):
        on = last[order[: np.searchsorted(-blocks[order], -k, "left")]] - k
        leave[on] = scaled(np.einsum("bxy,by->bx", through[on + 1], leave[on + 1]))
    ahead, message = np.empty_like(emit), enter
    for t in range(STEP):
        message = np.where(real[t][:, None], scaled((message @ move) * emit[t]), message)
        ahead[t] = message
    message = leave
    for t in range(STEP - 1, -1, -1):
        ahead[t] *= message
        message = np.where(real[t][:, None], scaled((message * emit[t]) @ move.T), message)
    both = ahead[column, row]
    return both / both.sum(axis=1, keepdims=True)


def _label(shared):
    def label(batches):
        model, features = shared.value, Features()
        langs = [*model["langs"], UNKNOWN]
        names = pa.array(langs)
        for batch in batches:
            count, size = batch.num_rows, len(model["langs"])
            scores, lengths = [], np.zeros(count, np.int64)
            for data, bounds, rows in _chunks(batch["text"]):
                starts, hashes, first, cells = features.words(data)
                scores.append(_emissions(model, hashes, first, cells))
                lengths[rows] = np.diff(np.searchsorted(starts, bounds))
            lengths = np.where(np.array(batch["letters"]) & (size > 0), lengths, -lengths)
            scores = np.concatenate(scores) if scores else np.zeros((0, size), np.float32)
            own = np.repeat(lengths > 0, np.abs(lengths))
            lengths = np.maximum(lengths, 0)
            ends = np.cumsum(lengths)
            chances = chain_posterior(scores[own], ends, model["steps"]) if own.any() else np.zeros((0, size))
            full = np.flatnonzero(lengths)
            best, share = np.full(count, size), np.zeros(count)
            spans, kinds, runs = np.zeros(count + 1, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
            if len(full):
                sums = np.add.reduceat(chances.astype(float), (ends - lengths)[full], axis=0) / lengths[full, None]
                best[full], share[full] = sums.argmax(axis=1), np.minimum(sums.max(axis=1), 1)
                kind = chances.argmax(axis=1)
                begins = np.union1d(np.flatnonzero(np.diff(kind)) + 1, (ends - lengths)[full])
                kinds, runs = kind[begins], np.diff(np.append(begins, len(kind)))
                spans[1:] = np.searchsorted(begins, ends)
            values = pa.StructArray.from_arrays([names.take(pa.array(kinds, pa.int64())), pa.array(runs, pa.int32())], ["lang", "words"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], names.take(pa.array(best, pa.int64())), pa.array(share), pa.ListArray.from_arrays(pa.array(spans), values)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return label


def _chunks(column: pa.Array, limit: int = 1 << 20):
    """Texts laid end to end, with a space between: (bytes, where each begins, their rows)."""
    parts, begins, size, start = [], [0], 0, 0
    for i, value in enumerate(column.cast(pa.large_binary())):
        text = value.as_py() or b""
        parts.append(text)
        size += len(text) + 1
        begins.append(size)
        if size > limit or i == len(column) - 1:
            yield np.frombuffer(b" ".join(parts), np.uint8), np.array(begins), slice(start, i + 1)
            parts, begins, size, start = [], [0], 0, i + 1
