"""Pseudonyms keep formats, validity and links.  All values are made up for the test."""

from __future__ import annotations

import datetime
import ipaddress
import re

from pyspark.sql import functions as F

from settleflow.llm.pseudonyms import pseudonymise
from settleflow.llm.queries import private_values

SCHEMA = "doc_id long, text string, n_replaced string"
CARDS = ["4041894974608795", "4532 0151 1283 0366", "6011-0009-9013-9424", "378282246310005"]
PHONES = ["+1 (988) 555-2485", "212-555-0143", "(415) 555 2671"]
ADDRESSES = ["70.123.182.155", "8.8.8.8"]
DATES = ["1984-02-29", "31.12.1999", "07/04/2023"]
EMAILS = ["bosbt.42@mail8.example", "Ann-Lee+x@a.example.org"]


def luhn(text):
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def shape(text):
    return re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "9", text)))


def replaced(spark, texts, key="secret"):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    return [(r["text"], r["n_replaced"]) for r in pseudonymise(rows, key).orderBy("doc_id").collect()]


def test_values_keep_their_format_and_links(spark):
    values = CARDS + PHONES + ADDRESSES + DATES + EMAILS
    texts = [f"Ein {v}, dann\n{v}. x" for v in values]
    got = replaced(spark, texts)
    for value, (text, count) in zip(values, got, strict=True):
        first, second = re.fullmatch(r"Ein (.*), dann\n(.*)\. x", text).groups()
        assert count == 2 and first == second != value
        if value in ADDRESSES:
            assert ipaddress.ip_address(first)
        else:
            assert shape(first) == shape(value)
        if value in CARDS:
            assert luhn(first) % 10 == 0 and first[0] == value[0]
        if value in DATES:
            form = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}[re.search(r"\D", value)[0]]
            old, new = (datetime.datetime.strptime(v, form) for v in (value, first))
            assert old.year // 100 == new.year // 100
        if value in EMAILS:
            assert first.split("@")[1] == value.split("@")[1]
    assert got != replaced(spark, texts, "other")


def test_cards_next_to_other_numbers(spark):
    card, other, phone = "4111 1111 1111 1111", "378282246310005", "212-555-0143"
    alone = {v: replaced(spark, [v])[0][0] for v in (card, other, phone, "2024-01-31", "01/31/2024", "8.8.8.8")}
    assert all(old != new for old, new in alone.items())
    forms = ["{c} 12/27", "{c} 123", "{c} 12/27 123", "7 {c}", "123 {c} 12 27", "1 {o} 250 2 {c} 99", "{c} {o}", "{c} {p}", "12 {p}"]
    forms += ["{c} {d}", "{c} {e} {o}", "{c} {a}", "{c} 5-x", "12/27 {c}"]
    names = {"c": card, "o": other, "p": phone, "d": "2024-01-31", "e": "01/31/2024", "a": "8.8.8.8"}
    got = replaced(spark, [f.format(**names) for f in forms])
    assert got == [(f.format(**{k: alone[v] for k, v in names.items()}), f.count("{")) for f in forms]


def test_long_runs_of_numbers(spark):
    texts = [" ".join(["12345"] * 3000), "7" * 50_000, "12345678-1234-1234-1234-123456789abc"]
    assert [shape(t) for t, _ in replaced(spark, texts)] == [shape(t) for t in texts]


def test_different_values_stay_different(spark):
    start = datetime.date(1900, 1, 1)
    days = [str(start + datetime.timedelta(i)) for i in range(3000)]
    addresses = [f"10.0.{i // 256}.{i % 256}" for i in range(3000)]
    for values in (days, addresses):
        got = replaced(spark, [" ".join(values)])[0][0].split(" ")
        assert len(set(got)) == len(got) == len(values) and got != values


def test_other_texts_stay(spark):
    texts = ["4041894974608796", "2023-02-30", "300.1.2.3", "1.2.3.4.5", "order 12345", "a@b", "", None, "x" * 100_000]
    assert replaced(spark, texts) == [(t, 0) for t in texts]
    empty = spark.createDataFrame([], SCHEMA)
    assert pseudonymise(empty, "k").collect() == []
    plan = pseudonymise(empty.withColumn("text", F.col("text")), "k")._jdf.queryExecution().toString()
    assert "Python" not in plan


def test_without_a_key_each_result_has_its_own(spark, tmp_path):
    spark.createDataFrame([(1, f"{CARDS[0]} {CARDS[0]}", "")], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    first, second = (private_values(spark, str(tmp_path)).first()["text"].split(" ") for _ in range(2))
    assert first[0] == first[1] != second[0] == second[1]
