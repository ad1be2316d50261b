"""Documents whose word shingles overlap: an exact Jaccard join.

Each document becomes the set of its distinct runs of five words.  Two
documents link when 100 * intersection >= 75 * union.  Candidates come from
prefixes: with the shingles in one global order, rare ones first, two linked
sets must share part of their first shingles.  Rare shingles are indexed one by
one.  Frequent ones, which many documents hold, are indexed as pairs: a prefix
is extended until two linked sets must share a rare shingle or two frequent
ones of the same class.  Candidates are then verified on the whole texts.

A shingle is rare when its cell in a table of counts holds less than about two
millionths of all shingles, so no rare group can outweigh a task.  Groups of
frequent pairs have no bound: each member is compared with the member that has
the fewest rare shingles, and only members that stay in other components are
compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm import rarity
from settleflow.llm.components import connected_components
from settleflow.llm.storage import PACKED, packed, prepared, shuffle_parts, stored, unpacked
from settleflow.llm.words import WordHasher, joined, mixed

WORDS = 5
PERCENT = 75
RARE = 200  # added to twice the mean cell: the largest count of a rare shingle

POSTING = np.dtype([("key", "<u8"), ("set", "<i8"), ("size", "<i4"), ("rest", "<i4")])
LONGS = 16  # in the signature of a set, 64 bits each
HUB_KEYS = 4  # one in so many frequent pairs links its group to its first member
SIGNATURE = ", ".join(["set long", *(f"bits{i} long" for i in range(LONGS))])
PAIR = "a long, b long, common long, rest long, sizes long"


def near_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Component of every document of ``docs`` (doc_id, text) under near-equality.

    Returns doc_id, n_shingles (size of the document's set) and component_id (the
    smallest doc_id that links reach, its own included).

    Null and blank texts have no shingles and link with nothing.  A text of
    fewer than ``words`` words is one shingle.  Equal texts share a component.
    Rows with a null doc_id take no part; repeated rows count once, and rows that
    share a doc_id but not a text are linked each by its own.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    spark = prepared(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where("doc_id is not null")
    scanned = stored(docs.mapInArrow(_scan(words), "doc_id long, n_shingles long, set long, slice int, counts binary"), "sets")
    sets = scanned.where("slice is null").select("doc_id", "n_shingles", "set").distinct()
    counts = rarity.summed(scanned.where("slice is not null").select("slice", "counts"))
    limit = int(RARE + 2 * counts.mean())
    prefixes = stored(
        docs.mapInArrow(_index(spark, counts, limit, words, percent), PACKED + ", frequent boolean"), "prefixes"
    )

    rare = _rare_pairs(prefixes, limit, percent, shuffle_parts(spark))
    groups = _frequent_groups(prefixes)
    # The member with the fewest rare shingles is the likeliest to be near all others.
    chosen = groups.where(f"key % {HUB_KEYS} = 0").withColumn("rank", F.struct("rare", "set"))
    hubs = chosen.join(chosen.groupBy("key").agg(F.min("rank").alias("hub"), F.count("*").alias("n")).where("n > 1"), "key")
    ends = [F.least("set", "hub.set").alias("a"), F.greatest("set", "hub.set").alias("b")]
    first = hubs.where("set <> hub.set").select(*ends, F.lit(0).cast("long").alias("common"), F.col("set").alias("member"), "hub")
    found = rare.select("a", "b", "common", F.col("b").alias("member"), F.struct(F.lit(0).alias("rare"), F.col("a").alias("set")).alias("hub"))
    pairs = stored(
        found.unionAll(first).groupBy("a", "b").agg(F.max("common").alias("common"), F.min_by(F.struct("member", "hub"), "hub").alias("by")).select("a", "b", "common", "by.*"),
        "pairs",
    )

    # One text stands for each distinct set of the candidates.
    of_set = sets.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    members = pairs.select(F.explode(F.array("a", "b")).alias("set")).unionAll(groups.select("set")).distinct()
    texts = docs.join(of_set.join(members, "set"), "doc_id").select("set", "text")
    texts = stored(texts.mapInArrow(_own_texts(words), "set long, text string").dropDuplicates(["set"]), "texts")

    # First one link for each set, by the most shared shingles; then what is still apart.
    best = pairs.groupBy("member").agg(F.min_by(F.struct("a", "b"), F.struct(-F.col("common"), "hub")).alias("pair")).select("pair.*").distinct()
    links = stored(_verified(best, texts, words, percent), "verified")
    labels = stored(connected_components(links), "components")
    apart = _across(pairs.select("a", "b"), labels).join(best, ["a", "b"], "left_anti")
    links = links.unionAll(stored(_verified(apart, texts, words, percent), "verified"))
    if not groups.isEmpty():
        labels = stored(connected_components(links), "components")
        labelled = _labelled(groups, labels, "set")
        split = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        left = stored(labelled.join(split.where("low <> high").select("key"), "key", "left_semi"), "apart")
        signed = texts.join(left.select("set").distinct(), "set", "left_semi").mapInArrow(_signatures(words), SIGNATURE)
        left = left.join(signed, "set")
        # Sets differ in at least as many shingles as their signatures in bits.
        apart = " + ".join(f"bit_count(x.bits{i} ^ y.bits{i})" for i in range(LONGS))
        near = f"({apart}) * {100 + percent}L <= (x.size + y.size) * {100 - percent}L"
        fits = f"x.key = y.key and x.set < y.set and x.component <> y.component and {_sizes_fit('x.size', 'y.size', percent)} and {near}"
        met = left.alias("x").join(left.alias("y"), F.expr(fits)).select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()
        met = met.join(pairs, ["a", "b"], "left_anti")
        links = links.unionAll(stored(_verified(met, texts, words, percent), "verified"))
    return _per_document(sets, links)


def _per_document(sets: DataFrame, links: DataFrame) -> DataFrame:
    labels = connected_components(links)
    of_set = _labelled(sets.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("least")), labels, "set")
    least = of_set.groupBy("component").agg(F.min("least").alias("component_id"))
    named = of_set.join(least, "component").select("set", "component_id")
    return sets.join(named, "set", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _labelled(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Add each node's component; a node without links is its own."""
    joined_rows = rows.join(labels.withColumnRenamed("node", column), column, "left")
    return joined_rows.withColumn("component", F.coalesce("component", column))


def _across(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs whose ends lie in different components."""
    left = _labelled(pairs, labels, "a").withColumnRenamed("component", "of_a")
    return _labelled(left, labels, "b").where("of_a <> component").select("a", "b")


def _sizes_fit(a: str, b: str, percent: int) -> str:
    return f"least({a}, {b}) * 100L >= greatest({a}, {b}) * {percent}L"


def _set_id(shingles: np.ndarray) -> int:
    """Identity of a set of sorted shingles, from their sum and xor."""
    both = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles) + np.uint64(len(shingles))], np.uint64)
    return int(mixed(mixed(both[:1]) + both[1:])[0].astype(np.int64))


def _own_texts(words: int):
    """Leave out texts that only share a doc_id with the one that has the set."""

    def own(batches):
        hasher = WordHasher()
        for batch in batches:
            found = [_set_id(np.unique(joined(hashes, words))) for hashes in hasher.texts(batch["text"])]
            yield batch.filter(pa.array(np.array(found, np.int64) == batch["set"].to_numpy(), pa.bool_()))

    return own


def _scan(words: int):
    """Size and identity of each document's set, and how often each shingle cell occurs."""

    def scan(batches):
        hasher, totals = WordHasher(), np.zeros(1 << rarity.BITS, np.int64)
        for batch in batches:
            sizes, ids, all_shingles = [], [], []
            for hashes in hasher.texts(batch["text"]):
                shingles = np.unique(joined(hashes, words))
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else 0)
                all_shingles.append(shingles)
            if sizes:
                totals += np.bincount(rarity.cells(np.concatenate(all_shingles)), minlength=len(totals))
            none = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.nulls(none, pa.int32()), pa.nulls(none, pa.binary())],
                ["doc_id", "n_shingles", "set", "slice", "counts"],
            )
        rows = rarity.count_rows(totals)
        empty = pa.nulls(rows.num_rows, pa.int64())
        yield pa.RecordBatch.from_arrays([empty, empty, empty, rows["slice"], rows["counts"]], ["doc_id", "n_shingles", "set", "slice", "counts"])

    return scan


def prefix(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of a set: rare shingles of its prefix, and keys of pairs of frequent ones.

    A linked set misses at most ``spare`` of these shingles.  Rare shingles fill
    the prefix first.  Frequent ones are dealt to classes, and a class with n of
    them in the prefix still holds a common pair after n - 2 are missed.  Classes
    follow the set's size, and sets near a limit are indexed under both sizes.
    """
    size = len(shingles)
    spare = size - -(-percent * size // 100)
    none = np.zeros(0, np.uint64)
    if size < 2:  # similar only to an equal set
        return none, none
    rare = shingles[~frequent][: spare + 1]
    if len(rare) > spare:
        return rare, none
    common, keys = shingles[frequent], []
    for level in range(size.bit_length(), (size * 100 // percent).bit_length() + 1):
        owner = (common % np.uint64(_classes(level, percent))).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        place = np.empty(len(common), np.int64)
        place[order] = np.arange(len(common)) - np.searchsorted(owner[order], owner[order])
        gained = np.cumsum(place > 0)
        order = order[order <= np.searchsorted(gained, spare + 1 - len(rare))]
        own, owner, gap = mixed(common[order] + np.uint64(level)), owner[order], 1
        while (same := owner[gap:] == owner[:-gap]).any():
            keys.append(mixed(own[:-gap][same] * np.uint64(3) + own[gap:][same]))
            gap += 1
    return rare, np.unique(np.concatenate(keys))


def _classes(level: int, percent: int) -> int:
    """Classes of frequent shingles for sets of up to ``2**level``.

    More classes make fewer pairs, but each class spends one shingle of the
    prefix.  The smallest sets of a level can spare this many.
    """
    return max(1, (percent**2 << level) // 25_000)


def _index(spark: SparkSession, counts: np.ndarray, limit: int, words: int, percent: int):
    """Postings of each distinct set in a task, packed by key."""
    table, buckets = spark.sparkContext.broadcast(counts), 8 * shuffle_parts(spark)

    def index(batches):
        hasher, seen, pairs = WordHasher(), set(), []

        def postings():
            for batch in batches:
                for hashes in hasher.texts(batch["text"]):
                    shingles = np.unique(joined(hashes, words))
                    if not len(shingles) or (name := _set_id(shingles)) in seen:
                        continue
                    seen.add(name)
                    rare, both = prefix(shingles, table.value[rarity.cells(shingles)] > limit, percent)
                    for keys, frequent in ((rare, False), (both, True)):
                        out = np.empty(len(keys), POSTING)
                        out["key"], out["set"], out["size"], out["rest"] = keys, name, len(shingles), len(shingles) - len(rare)
                        if not frequent:
                            yield out
                        elif len(out):
                            pairs.append(out)

        def flagged(rows, frequent):
            for batch in packed(rows, "key", buckets):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.repeat(pa.scalar(frequent), batch.num_rows)], ["bucket", "records", "frequent"])

        yield from flagged(postings(), False)
        yield from flagged(pairs, True)

    return index


def _rare_pairs(prefixes: DataFrame, limit: int, percent: int, parts: int) -> DataFrame:
    """Pairs of sets that share enough rare prefix shingles to be linked."""

    def pair(batches):
        rows = unpacked(batches, POSTING)
        rows = rows[np.lexsort((rows["set"], rows["key"]))]
        same = (rows["key"][1:] == rows["key"][:-1]) & (rows["set"][1:] == rows["set"][:-1])
        rows = rows[np.concatenate([[True], ~same])] if len(rows) else rows
        shared = rows["key"][1:] == rows["key"][:-1]
        rows = rows[np.concatenate([[False], shared]) | np.concatenate([shared, [False]])] if len(rows) else rows
        found, left, gap = [], np.arange(len(rows)), 1
        while len(left := left[left + gap < len(rows)]) and len(left := left[rows["key"][left] == rows["key"][left + gap]]):
            x, y = rows[left], rows[left + gap]
            fits = np.minimum(x["size"], y["size"]) * 100 >= np.maximum(x["size"], y["size"]).astype(np.int64) * percent
            out = np.empty(fits.sum(), [("a", "<i8"), ("b", "<i8"), ("rest", "<i8"), ("sizes", "<i8")])
            x, y = x[fits], y[fits]
            out["a"], out["b"] = x["set"], y["set"]
            out["rest"], out["sizes"] = np.maximum(x["rest"], y["rest"]), x["size"].astype(np.int64) + y["size"]
            found.append(out)
            gap += 1
        if found:
            out, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (out["a"], out["b"], times, out["rest"], out["sizes"])], ["a", "b", "common", "rest", "sizes"])

    spread = prefixes.where("not frequent").select("bucket", "records").repartition(parts, "bucket")
    pairs = spread.mapInArrow(pair, PAIR)
    totals = pairs.groupBy("a", "b").agg(F.sum("common").alias("common"), F.max("rest").alias("rest"), F.max("sizes").alias("sizes"))
    # The set whose prefix ends first shares no more than common + rest with the other.
    return totals.where(f"(common + rest) * {100 + percent} >= sizes * {percent}").select("a", "b", "common")


def _frequent_groups(prefixes: DataFrame) -> DataFrame:
    """Rows (key, set, size, rare) of the keys made of two frequent shingles; ``rare`` counts the set's rare ones."""
    names = ["key", "set", "size", "rare"]

    def rows(batches):
        for batch in batches:
            out = unpacked([batch], POSTING)
            columns = [out["key"].view(np.int64), out["set"], out["size"], out["size"] - out["rest"]]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

    return prefixes.where("frequent").select("bucket", "records").mapInArrow(rows, "key long, set long, size int, rare int").dropDuplicates(["key", "set"])


def _signatures(words: int):
    """A bit table for each set, in which every shingle flips one bit."""

    def sign(batches):
        hasher, bits = WordHasher(), 64 * LONGS
        for batch in batches:
            rows = np.zeros((batch.num_rows, LONGS), np.int64)
            for row, hashes in zip(rows, hasher.texts(batch["text"]), strict=True):
                places = (np.unique(joined(hashes, words)) % np.uint64(bits)).astype(np.int64)
                row[:] = np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).view(np.int64)
            columns = [pa.array(np.ascontiguousarray(column)) for column in rows.T]
            yield pa.RecordBatch.from_arrays([batch["set"], *columns], ["set", *(f"bits{i}" for i in range(LONGS))])

    return sign


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose whole texts are similar enough."""

    def verify(batches):
        hasher = WordHasher()
        for batch in batches:
            keep = []
            for x, y in zip(hasher.texts(batch["text_a"]), WordHasher().texts(batch["text_b"]), strict=True):
                x, y = np.unique(joined(x, words)), np.unique(joined(y, words))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.join(texts.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a")
    sides = sides.join(texts.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b")
    return sides.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")
