"""Removed lines against a comparison of every line with all earlier ones."""

from __future__ import annotations

import random
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from settleflow.llm import line_dedup
from settleflow.session import job_dir

SCHEMA = "doc_id long, text string, line string, n_chars long"


def brute_force(rows, percent=75, least=5):
    kept, seen = [], []
    for doc, text in sorted(r for r in rows if r[0] is not None and r[1] is not None):
        lines = []
        for line in text.split("\n"):
            words = {w.lower() for w in line.split()}
            if len(words) >= least:
                match = any(100 * len(words & s) >= percent * len(words | s) for s in seen)
                seen.append(words)
                if match:
                    continue
            lines.append(line)
        kept.append((doc, "\n".join(lines)))
    return kept


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)] + [f"rare{i}" for i in range(2000)]
    pool = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 6, 9, 25, 70]))] for _ in range(60)]
    out = []
    for doc in range(120):
        lines = []
        for _ in range(rng.randrange(7)):
            line = list(rng.choice(pool))
            for _ in range(rng.randrange(5)):
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
            lines.append(" ".join(line))
        out.append((doc * 3, "\n".join(lines)))
    return out + [(-5, "A B c d e f\n\n a  b C d e f \nshort one\nshort one"), (1000, ""), (1001, "\n\n")]


def test_equals_comparison_with_all_earlier_lines(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", -1, "a", "b", "c") for r in rows], SCHEMA + ", removed string, _lines string, of string")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in got.collect()) == brute_force(rows)


def test_order_of_rows_and_files_does_not_matter(spark, rows, tmp_path):
    a, b = "a b c d e f g h", "a b c d e f g x"
    rows = [*rows, (2005, a), (2010, b), (2030, b), (2040, "b c d e f g x y")]
    mixed = random.Random(5).sample(rows[:-4], len(rows) - 4) + [rows[-2], rows[-1], rows[-3], rows[-4]]
    for i in range(4):  # so few bytes that tasks read several files
        part = spark.createDataFrame([(*r, "", -1) for r in mixed[i * len(mixed) // 4 : (i + 1) * len(mixed) // 4]], SCHEMA)
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    got = line_dedup.drop_repeated_lines(spark.read.parquet(str(tmp_path / "docs")).coalesce(1))
    assert sorted((r["doc_id"], r["text"]) for r in got.collect()) == brute_force(rows)


def test_line_that_matches_a_later_candidate_only(spark):
    # The last line shares rare words with the first, but matches only the second.
    texts = ["a b c d e f g h x1 x2 x3", "a b c d e f g h", "a b c d e f g h y1 y2"]
    docs = spark.createDataFrame([(i, t, "", -1) for i, t in enumerate(texts)], SCHEMA)
    assert sorted((r["doc_id"], r["text"]) for r in line_dedup.drop_repeated_lines(docs).collect()) == brute_force(enumerate(texts))


def test_alike_lines_are_not_all_compared_with_each_other(spark, monkeypatch):
    # The first line is close to all others, but matches none of them; the others match each other.
    shared = [f"s{i}" for i in range(165)]
    texts = [" ".join(shared + [f"a{i}" for i in range(35)])]
    texts += [" ".join(shared + [f"b{i}" for i in range(33)] + [f"c{n}", f"d{n}"]) for n in range(60)]
    compared, verified, matching = [], line_dedup._verified, line_dedup._matching

    def counted(rows, pairs, percent):
        compared.append(pairs.count())
        return verified(rows, pairs, percent)

    def counted_again(rows, met, percent):
        earlier = {(r["doc_id"], r["line"], place) for r in met.collect() for place in np.frombuffer(r["earlier"], line_dedup.PLACE).tolist()}
        compared.append(len(earlier))
        return matching(rows, met, percent)

    monkeypatch.setattr(line_dedup, "_verified", counted)
    monkeypatch.setattr(line_dedup, "_matching", counted_again)
    docs = spark.createDataFrame([(i, t, "", -1) for i, t in enumerate(texts)], SCHEMA)
    assert sorted((r["doc_id"], r["text"]) for r in line_dedup.drop_repeated_lines(docs).collect()) == brute_force(enumerate(texts))
    assert sum(compared) < 10 * len(texts)


def test_many_lines_that_nearly_match_do_not_become_pairs(spark, monkeypatch):
    # Every line is close to all others, but only the last matches one: the 40th.
    shared = [f"s{i}" for i in range(165)]
    texts = [" ".join(shared + [f"{n}w{i}" for i in range(33)]) for n in range(60)]
    texts.append(" ".join([*texts[40].split()[:-12], *(f"x{i}" for i in range(12))]))
    tables, stored = {}, line_dedup.stored

    def counted(df, name, keep=False):
        table = stored(df, name, keep)
        tables[name] = max(tables.get(name, 0), table.count())
        return table

    monkeypatch.setattr(line_dedup, "stored", counted)
    monkeypatch.setattr(line_dedup, "LINES_IN_BLOCK", 7)
    docs = spark.createDataFrame([(i, t, "", -1) for i, t in enumerate(texts)], SCHEMA)
    assert [tuple(r) for r in line_dedup.repeated_lines(docs).collect()] == [(60, 0)]
    del tables["lines"]  # holds the counts of all words, too
    assert max(tables.values()) < 10 * len(texts), tables


def test_lines_that_share_frequent_words_only(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(150):
        line = rng.sample(range(150), rng.choice([5, 7, 8, 15, 16, 21, 43, 64, 90]))
        texts.append(" ".join(map(str, line)))
        dropped = rng.randrange(len(line) // 3 + 1)
        texts.append(" ".join(map(str, rng.sample(line, len(line) - dropped))))
    docs = spark.createDataFrame([(i, t, "", -1) for i, t in enumerate(texts)], SCHEMA)
    for percent in (75, 50):
        got = line_dedup.drop_repeated_lines(docs, percent, 1)
        assert sorted((r["doc_id"], r["text"]) for r in got.collect()) == brute_force(enumerate(texts), percent, 1)


def test_lines_that_meet_by_chance_stay_in_their_task(spark, monkeypatch):
    rng = random.Random(7)
    texts = [" ".join(f"w{i}" for i in rng.sample(range(200), 30)) for _ in range(600)]
    met, stored = [], line_dedup.stored

    def counted(df, name, keep=False):
        table = stored(df, name, keep)
        if name == "met":
            met.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "stored", counted)
    docs = spark.createDataFrame([(i, t, "", -1) for i, t in enumerate(texts)], SCHEMA)
    assert line_dedup.repeated_lines(docs).count() == 0
    assert len(met) == 1 and met[0] < len(texts) // 10


def test_more_lines_than_one_slice_of_a_batch_holds(spark):
    count = line_dedup.LINES_AT_ONCE + 3
    a, b = "one two three four five six", "red green blue black white grey"
    docs = spark.createDataFrame([(1, f"{a}\n{b}\n" + "x\n" * count, "", -1), (2, f"{b}\n{a}\nlast", "", -1)], SCHEMA)
    assert line_dedup.drop_repeated_lines(docs).where("doc_id = 2").first()["text"] == "last"


def test_only_the_result_stays_on_disk(spark, rows):
    folder = Path(job_dir(spark, "corpus"))
    before = set(folder.glob("*"))
    line_dedup.repeated_lines(spark.createDataFrame([(*r, "", -1) for r in rows], SCHEMA)).collect()
    assert [p.name.split("-")[0] for p in set(folder.glob("*")) - before] == ["repeated"]


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d e f", "", 1), (1, None, "", None), (2, "a b c d e f", "", 11), (2, "a b c d e f", "", 11)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(str, line_dedup.drop_repeated_lines(docs).collect())) == sorted(map(str, docs.collect()))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).collect() == []


def test_a_task_indexes_long_input_in_small_pieces():
    rng = random.Random(8)
    texts = ["\n".join(" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(8)) for _ in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(texts)], ["doc_id", "text"])
    # Stands for a session: the function asks for a setting and a broadcast only.
    context = SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value))
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name: "8"))
    counts = np.full(1 << line_dedup.COUNT_BITS, 1000, np.uint32)
    tracemalloc.start()
    try:
        sizes = [len(r) for part in line_dedup._index(session, counts, 75, 5)([batch]) for r in part["records"].to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes and peak < 55 << 20
