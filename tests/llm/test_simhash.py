"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from settleflow.llm import simhash

SCHEMA = "doc_id long, text string, bits string, component string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values):
    """Smallest index that each index reaches over links of three bits or fewer."""
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 3 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprint_of_odd_texts(monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK_WORDS", 50)
    for text in [None, "", " \t\n", "One", "one TWO", "a b c d", "É é\x0bÀ b \x1c x", "😀 a\r\nb", "word " * 999, " ".join(map(str, range(2000)))]:
        assert simhash.simhash(text) == plain_fingerprint(text)


@pytest.mark.parametrize("bits", [0, 4, 12])
def test_all_pairs_within_the_radius_connect(bits):
    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):  # chains whose neighbours are one to five bits apart
        for _ in range(rng.randrange(9)):
            for b in rng.sample(range(64), rng.randrange(1, 6)):
                value ^= 1 << b
            values.add(value)
    values = sorted(values)
    label = dict(zip(values, values, strict=True))
    for cell in range(1 << bits):
        for a, b in zip(*simhash.met(np.array(values, np.uint64), cell, bits), strict=True):
            low, high = sorted((label[int(a)], label[int(b)]))
            label = {k: low if v == high else v for k, v in label.items()}
    assert [values.index(label[v]) for v in values] == components(values)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(25):
        text = rng.choices(words, k=rng.choice([2, 30, 4000]))
        for _ in range(rng.randrange(1, 8)):
            rows.append((len(rows) * 3 - 40, " ".join(text)))
            text[rng.randrange(len(text))] = rng.choice(words)
    rows += [(900, None), (901, ""), (902, "\n"), (903, "x " * 200_000), (900, None)]
    got = simhash.near_copies(spark.createDataFrame([(*r, "clash", "") for r in rows] + [(None, "no id", "", "")], SCHEMA)).collect()
    rows.sort(key=lambda r: r[0])
    prints = [plain_fingerprint(t) for _, t in rows]
    want = sorted((d, f"{p:016x}", rows[c][0]) for (d, _), p, c in zip(rows, prints, components(prints), strict=True))
    assert sorted(tuple(r) for r in got) == want
    assert len({r["component_id"] for r in got}) < len(rows) - 20


def test_no_rows(spark):
    assert simhash.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []
