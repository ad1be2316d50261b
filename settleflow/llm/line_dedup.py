"""Remove lines that repeat earlier lines of the corpus, exactly or nearly.

A line is the set of its words.  Two lines match when their Jaccard similarity
reaches a threshold, and a line goes when an earlier one matches it.  The join
is exact.  With the words of every line ordered by rarity, two matching lines
share a rare word among their first ones, or two other words of the same class.
Lines are indexed by such words and pairs of words.

Each index entry also holds the line's size, a 128-bit signature whose difference
never exceeds that of the sets, and how many words a match must lack before this
key.  So lines that meet by chance are told apart where they meet, and only likely
matches leave the task.  These are verified on the lines themselves.

A line is first compared with the earliest few likely matches under each of its
keys.  Only lines that match none of them are compared with all others there, in
blocks of lines, so that large groups of similar lines do not become pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm import rarity
from settleflow.llm.storage import PACKED, packed, passing_tables, prepared, shuffle_parts, stored
from settleflow.llm.words import WordHasher, mixed

PERCENT = 75
MIN_WORDS = 5
RARE = 30  # the largest count of a word that is a key of its own
COUNT_BITS = 22  # of the table of word counts
FIRST = 4  # likely matches under a key that each later line is compared with at first
MEMBER = np.dtype([("doc", "<i8"), ("line", "<u4"), ("size", "<u4"), ("lacks", "u1"), ("low", "<i8"), ("high", "<i8")])
KEYED = np.dtype([("key", "<u8"), *MEMBER.descr])
POSTING = np.dtype([("key", "<u4"), *MEMBER.descr])  # the bucket holds the rest of the key
PLACE = np.dtype([("doc", "<i8"), ("line", "<i8")])
LINES_IN_BLOCK = 10_000  # on average, of the earlier lines that later ones are compared with
POSTINGS_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 200  # that a task indexes together
SHORT = 40  # words of the largest sets whose signature is folded to 64 bits
WORD_BITS = np.uint64(44)  # of a word's hash; the rest of a number holds its line in a batch
WORD_MASK = np.uint64((1 << 44) - 1)
LINES_AT_ONCE = 1 << 20  # that fit in the rest of a number
WANTED_BITS = 24


def drop_repeated_lines(docs: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines that match an earlier one.

    Lines are ordered by doc_id and place.  Lines of fewer than ``min_words``
    different words repeat by chance and always stay.  Every row of ``docs`` is
    returned with all its columns; a text may become empty, and ``n_chars``, if
    there is one, is counted anew.  Rows with a null text or doc_id are returned
    as they are.  Rows that share a doc_id count as one document.
    """
    removed = repeated_lines(docs, percent, min_words)
    lists = removed.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("line").alias("removed"))
    # The columns of docs travel as one, so that their names meet no others.
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    rows = rows.join(lists, F.col("row.doc_id") == F.col("of"), "left")
    lines = F.when(F.col("removed").isNotNull(), F.split("row.text", "\n", -1))
    rows = rows.select("row", "removed", lines.alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    text = F.array_join(F.transform(left, lambda i: F.get(F.col("lines"), i)), "\n")
    rows = rows.select("row", F.when(F.col("removed").isNotNull(), text).alias("cut"))
    new = {"text": F.coalesce("cut", "row.text"), "n_chars": F.coalesce(F.length("cut").cast("long"), F.col("row")["n_chars"])}
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def repeated_lines(docs: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Places (doc_id, line from 0) of the lines that match an earlier one."""
    spark = prepared(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.where("doc_id is not null and text is not null")
    with passing_tables(spark):
        scanned = stored(rows.mapInArrow(_scan(min_words), f"{LINE}, slice int, counts binary"), "lines")
        lines = scanned.where("slice is null").drop("slice", "counts")
        counts = rarity.summed(scanned.where("slice is not null").select("slice", "counts"), COUNT_BITS)
        postings = rows.mapInArrow(_index(spark, counts, percent, min_words), PACKED).repartition(shuffle_parts(spark), "bucket")

        met = stored(postings.mapInArrow(_meeting(percent), f"{PAIR}, more boolean, members binary"), "met")
        pairs = met.where("members is null").groupBy("doc_id", "line", "other_doc", "other_line").agg(F.max("more").alias("more"))
        matched = _verified(rows, pairs, percent)
        later = matched.where("same").select("doc_id", "line")
        # A line may have more likely matches under a key than the first ones.
        more = matched.where("more").select("doc_id", "line").distinct()
        open_lines = stored(more.join(later, ["doc_id", "line"], "left_anti"), "open")
        if not open_lines.isEmpty():
            wanted = spark.sparkContext.broadcast(_bits(open_lines))
            groups = met.where("members is not null").select("members").repartition(shuffle_parts(spark))
            rest = groups.mapInArrow(_all_earlier(wanted, percent), "doc_id long, line int, earlier binary")
            later = later.unionAll(_matching(rows, rest.join(open_lines, ["doc_id", "line"], "left_semi"), percent))

        first = lines.groupBy("set").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
        copies = lines.join(first, "set").where("struct(doc_id, line) <> first").select("doc_id", "line")
        return stored(copies.unionAll(later).distinct(), "repeated", keep=True)


LINE = "doc_id long, line int, set long"
PAIR = "doc_id long, line int, other_doc long, other_line int"


def _lines(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Document, place and text of every line of a batch."""
    parts = pc.split_pattern(batch["text"].cast(pa.large_string()), "\n")
    owner = pc.list_parent_indices(parts).to_numpy()
    starts = np.searchsorted(owner, owner)
    return batch["doc_id"].to_numpy()[owner], np.arange(len(owner)) - starts, parts.flatten()


class WordSets:
    """The distinct words of many lines, laid end to end."""

    def __init__(self, hasher: WordHasher, texts: pa.Array, least: int):
        lines, sizes, words = [], [], []
        for first in range(0, len(texts), LINES_AT_ONCE):
            found = list(hasher.texts(texts.slice(first, LINES_AT_ONCE)))
            owner = np.repeat(np.arange(len(found), dtype=np.uint64), [len(f) for f in found])
            keys = np.sort((owner << WORD_BITS) | (np.concatenate(found) & WORD_MASK))
            keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
            owner = (keys >> WORD_BITS).astype(np.int64)
            count = np.bincount(owner, minlength=len(found))
            keep = count >= least
            lines.append(first + np.flatnonzero(keep))
            sizes.append(count[keep])
            words.append(keys[keep[owner]] & WORD_MASK)
        self.lines, self.sizes = (np.concatenate([np.zeros(0, np.int64), *a]) for a in (lines, sizes))
        self.words = np.concatenate([np.zeros(0, np.uint64), *words])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def cells(self) -> np.ndarray:
        return rarity.cells(self.words << np.uint64(20), COUNT_BITS)

    def ids(self) -> np.ndarray:
        """Identity of each set, from the sum and the xor of its words."""
        if not len(self.lines):
            return np.zeros(0, np.int64)
        spread = mixed(self.words)
        both = mixed(np.add.reduceat(spread, self.starts)) + np.bitwise_xor.reduceat(spread, self.starts)
        return mixed(both + self.sizes.astype(np.uint64)).view(np.int64)

    def signatures(self) -> tuple[np.ndarray, np.ndarray]:
        """128 bits of each set, of which a word flips one: sets differ in at least as many words as these in bits."""
        if not len(self.lines):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        bit, high = np.uint64(1) << (self.words & np.uint64(63)), (self.words & np.uint64(64)) > 0
        return tuple(np.bitwise_xor.reduceat(np.where(h, bit, np.uint64(0)), self.starts).view(np.int64) for h in (~high, high))

    def chosen(self, keep: np.ndarray) -> None:
        """Leave only some of the sets."""
        self.words = self.words[np.repeat(keep, self.sizes)]
        self.lines, self.sizes = self.lines[keep], self.sizes[keep]
        self.starts = np.cumsum(self.sizes) - self.sizes


def _scan(min_words: int):
    """Identity of each line's set, and how often words occur in lines."""

    def scan(batches):
        names = ["doc_id", "line", "set", "slice", "counts"]
        hasher, totals, cells = WordHasher(), np.zeros(1 << COUNT_BITS, np.int64), [np.zeros(0, np.int64)]
        for batch in batches:
            docs, places, texts = _lines(batch)
            sets = WordSets(hasher, texts, min_words)
            cells.append(sets.cells())
            if sum(map(len, cells)) > len(totals):
                totals += np.bincount(np.concatenate(cells), minlength=len(totals))
                cells.clear()
            columns = [pa.array(docs[sets.lines]), pa.array(places[sets.lines], pa.int32()), pa.array(sets.ids())]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(sets.lines), k) for k in (pa.int32(), pa.binary()))], names)
        if cells:
            totals += np.bincount(np.concatenate(cells), minlength=len(totals))
        rows = rarity.count_rows(totals)
        empty = [pa.nulls(rows.num_rows, k) for k in (pa.int64(), pa.int32(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*empty, rows["slice"], rows["counts"]], names)

    return scan


def _earliest(names: np.ndarray, docs: np.ndarray, places: np.ndarray, seen: dict) -> np.ndarray:
    """Which lines of a batch are the first of their set, also among those in ``seen``, which is updated."""
    order = np.lexsort((places, docs, names))
    order = order[np.diff(names[order], prepend=~names[order[:1]]) != 0]
    keep = np.zeros(len(names), bool)
    for i, name, doc, place in zip(*(a.tolist() for a in (order, names[order], docs[order], places[order])), strict=True):
        at = (doc << 32) + place
        if name not in seen or at < seen[name]:
            seen[name], keep[i] = at, True
    return keep


def _in_group(groups: np.ndarray) -> np.ndarray:
    """Place of each row in its group, whose rows stand together."""
    starts = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1) != 0)
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))


def index_keys(sizes: np.ndarray, words: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of sets of words, the set that each is of, and how many of its words a match lacks.

    ``words`` holds the sets end to end, each by growing ``counts``.  A matching
    set misses at most ``spare`` words of a set.  If more than that are rare, a rare
    one is shared.  Otherwise the rare ones may all be missed, and ``wanted`` is what
    must outlast the other misses: a class with n words still holds a common pair
    after n - 2 of them are missed.  Classes follow the set's size, and sets near a
    limit are indexed under both sizes.

    Of two sets that match, take the first key in their order that they share.
    Words before it are missed, save for one in each class.
    """
    line = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(line)) - (np.cumsum(sizes) - sizes)[line]
    common = -(-percent * sizes // 100)
    spare = sizes - common
    rare = np.bincount(line[counts <= RARE], minlength=len(sizes))
    # A word that occurs once is in no other line.
    single = ((counts <= RARE) | (common < 2)[line]) & (place <= spare[line]) & (counts > 1)
    keys, owners, lacks = [mixed(words[single])], [line[single]], [place[single]]
    wanted = np.maximum(spare + 1 - rare, 0)
    least, most = (np.frexp(n)[1].astype(np.int64) for n in (sizes, sizes * 100 // percent))
    for up in range(int((most - least).max(initial=-1)) + 1):
        level = least + up
        # More classes make fewer pairs, but each spends a word; the smallest sets of a level can spare these.
        classes = np.maximum(1, (percent**2 << level) // 35_000)
        last = np.where(level <= most, rare + wanted + classes, 0)
        own = np.flatnonzero((place >= rare[line]) & (place < last[line]) & (wanted > 0)[line])
        owner, word = line[own], words[own]
        group = owner * int(classes.max()) + (mixed(word) % classes[owner].astype(np.uint64)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        gained = np.zeros(len(own), np.int64)
        gained[order] = _in_group(group[order]) > 0
        before = np.cumsum(gained) - gained
        before -= before[np.arange(len(own)) - _in_group(owner)]
        order = order[(before < wanted[owner])[order]]
        owner, word, group, lack = owner[order], word[order], group[order], (rare[owner] + before)[order]
        left, gap = np.arange(len(order)), 1
        while len(left := left[left + gap < len(order)]) and len(left := left[group[left] == group[left + gap]]):
            keys.append(mixed(mixed(word[left] + level[owner[left]].astype(np.uint64)) * np.uint64(3) + word[left + gap]))
            owners.append(owner[left])
            lacks.append(lack[left + gap])
            gap += 1
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(lacks)


def _index(spark: SparkSession, counts: np.ndarray, percent: int, min_words: int):
    """Postings of the index keys of the first line of each set.

    Rows come in any order, so a task also lists a line that is earlier than all
    it has read before with the same set.  The first line of the corpus is always
    among them; the others are copies of it.
    """
    table, buckets = spark.sparkContext.broadcast(counts), 8 * shuffle_parts(spark)

    def index(batches):
        hasher, seen = WordHasher(), {}

        def postings():
            for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
                docs, places, texts = _lines(batch)
                sets = WordSets(hasher, texts, min_words)
                sets.chosen(_earliest(sets.ids(), docs[sets.lines], places[sets.lines], seen))
                if not len(sets.lines):
                    continue
                line = np.repeat(np.arange(len(sets.lines)), sets.sizes)
                count = table.value[sets.cells()]
                order = np.argsort((line << 32) + count, kind="stable")
                keys, own, lacks = index_keys(sets.sizes, sets.words[order], count[order], percent)
                low, high = sets.signatures()
                short = sets.sizes <= SHORT
                low, high = np.where(short, low ^ high, low), np.where(short, 0, high)
                out = np.empty(len(own), KEYED)
                out["key"], out["doc"], out["line"] = keys, docs[sets.lines[own]], places[sets.lines[own]]
                out["size"], out["lacks"], out["low"], out["high"] = sets.sizes[own], np.minimum(lacks, 255), low[own], high[own]
                yield out

        for batch in packed(postings(), "key", buckets, 250_000):
            records = []
            for record in batch["records"]:
                rows = np.frombuffer(record.as_py(), KEYED)
                out = np.empty(len(rows), POSTING)
                out["key"] = rows["key"] & np.uint64(0xFFFFFFFF)
                for name in MEMBER.names:
                    out[name] = rows[name]
                records.append(_planes(out))
            yield pa.RecordBatch.from_arrays([batch["bucket"], pa.array(records, pa.binary())], ["bucket", "records"])

    return index


def _planes(rows: np.ndarray) -> bytes:
    """Records as all their first bytes, all their second ones and so on, which compresses far better."""
    return rows.view(np.uint8).reshape(len(rows), rows.dtype.itemsize).T.tobytes()


def _records(planes: bytes, dtype: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1).T).view(dtype).reshape(-1)


def _line_hash(docs: np.ndarray, lines: np.ndarray) -> np.ndarray:
    return (mixed(docs.astype(np.uint64) * np.uint64(1_000_003) + lines.astype(np.uint64)) >> np.uint64(64 - WANTED_BITS)).astype(np.int64)


def _bits(lines: DataFrame) -> np.ndarray:
    """A table of 2**24 bits with those of the given lines set; it takes 2 MB for any number of lines."""

    def mark(batches):
        bits = np.zeros(1 << WANTED_BITS, bool)
        for batch in batches:
            bits[_line_hash(batch["doc_id"].to_numpy(), batch["line"].to_numpy())] = True
        slices = np.packbits(bits).reshape(64, -1)
        full = np.flatnonzero(slices.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([slices[i].tobytes() for i in full], pa.binary())], ["slice", "bits"])

    def unite(batches):
        found = {}
        for batch in batches:
            for i, bits in zip(*(batch[c].to_pylist() for c in ("slice", "bits")), strict=True):
                found[i] = found.get(i, 0) | np.frombuffer(bits, np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array([b.tobytes() for b in found.values()], pa.binary())], ["slice", "bits"])

    schema = "slice int, bits binary"
    table = np.zeros((64, (1 << WANTED_BITS) // 512), np.uint8)
    marked = lines.select("doc_id", "line").mapInArrow(mark, schema)
    for row in marked.repartition(64, "slice").mapInArrow(unite, schema).collect():  # 64 rows at most
        table[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return np.unpackbits(table.reshape(-1)).astype(bool)


def _pair_columns(later: np.ndarray, earlier: np.ndarray) -> list[pa.Array]:
    columns = [later["doc"], later["line"].astype(np.int32), earlier["doc"], earlier["line"].astype(np.int32)]
    return [pa.array(np.ascontiguousarray(c)) for c in columns]


def _likely(rows: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Which of the lines ``x`` and ``y`` under a key may match, by all that the index holds of them."""
    a, b = rows["size"][x], rows["size"][y]
    # Sets of a and b words that match differ in (a + b) * (100 - percent) / (100 + percent) words at most.
    most = (a + b) * (100 - percent) // (100 + percent)
    fits = np.flatnonzero((np.minimum(a, b) * 100 >= np.maximum(a, b) * percent) & (rows["lacks"][x] + rows["lacks"][y] <= most))
    x, y = x[fits], y[fits]
    low, high = (rows[name][x] ^ rows[name][y] for name in ("low", "high"))
    folded = np.minimum(a, b)[fits] <= SHORT
    apart = np.where(folded, np.bitwise_count(low ^ high), np.bitwise_count(low) + np.bitwise_count(high))
    near = np.zeros(len(a), bool)
    near[fits] = apart <= most[fits]
    return near


def _columns(rows: np.ndarray) -> dict[str, np.ndarray]:
    return {name: rows[name].astype(np.uint64 if name in ("low", "high") else np.int64) for name in ("size", "lacks", "low", "high")}


def _meeting(percent: int):
    """Pairs of each line with its first likely matches under each key, and the lines of the keys that have more."""

    def meeting(batches):
        buckets: dict[int, list[bytes]] = {}
        for batch in batches:
            for bucket, record in zip(batch["bucket"].to_pylist(), batch["records"].to_pylist(), strict=True):
                buckets.setdefault(bucket, []).append(record)
        keys, parts, count = [], [], 0
        while buckets:
            bucket, records = buckets.popitem()
            for record in records:
                parts.append(_records(record, POSTING))
                keys.append(parts[-1]["key"].astype(np.int64) + (bucket << 32))
                count += len(parts[-1])
            if count >= POSTINGS_AT_ONCE or not buckets:
                yield from _met(np.concatenate(keys), np.concatenate(parts), percent)
                keys, parts, count = [], [], 0

    return meeting


def _met(keys: np.ndarray, rows: np.ndarray, percent: int):
    names = ["doc_id", "line", "other_doc", "other_line", "more", "members"]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    order = order[np.append(same, False) | np.insert(same, 0, False)]
    if not len(order):
        return
    keys, rows = keys[order], rows[order]
    order = np.lexsort((rows["lacks"], rows["line"], rows["doc"], keys))
    keys, rows = keys[order], rows[order]
    again = (np.diff(keys) == 0) & (np.diff(rows["doc"]) == 0) & (rows["line"][1:] == rows["line"][:-1])
    keep = np.insert(~again, 0, True)
    keys, rows = keys[keep], rows[keep]

    # Lines by number, so that a pair is one number too.
    order = np.lexsort((rows["line"], rows["doc"]))
    moved = (np.diff(rows["doc"][order]) != 0) | (rows["line"][order[1:]] != rows["line"][order[:-1]])
    number = np.zeros(len(rows), np.int64)
    number[order[1:]] = np.cumsum(moved)
    of = np.zeros(len(rows), np.int64)
    of[number] = np.arange(len(rows))

    place, columns = _in_group(keys), _columns(rows)
    found, likely, full = [np.zeros(0, np.int64)], np.zeros(len(rows), np.int64), np.zeros(len(rows), bool)
    left, i = np.flatnonzero(place > 0), 0
    while len(left):
        earlier = left - place[left] + i
        near = _likely(columns, left, earlier, percent)
        found.append((number[left[near]] << 32) + number[earlier[near]])
        likely[left[near]] += 1
        i += 1
        left = left[place[left] > i]
        enough = likely[left] >= FIRST
        full[left[enough]] = True
        left = left[~enough]
    pairs = np.unique(np.concatenate(found))
    more = np.zeros(len(rows), bool)
    more[number[full]] = True
    for first in range(0, len(pairs), 100_000):
        some = pairs[first : first + 100_000]
        ends = _pair_columns(rows[of[some >> 32]], rows[of[some & 0xFFFFFFFF]])
        yield pa.RecordBatch.from_arrays([*ends, pa.array(more[some >> 32]), pa.nulls(len(some), pa.binary())], names)
    starts = np.flatnonzero(place == 0)
    sizes = np.diff(np.append(starts, len(rows)))
    longer = np.logical_or.reduceat(full, starts)
    members = np.empty(len(rows), MEMBER)
    for name in MEMBER.names:
        members[name] = rows[name]
    groups = list(zip(*(a[longer].tolist() for a in (starts, sizes)), strict=True))
    for first in range(0, len(groups), 100):
        some = [_planes(members[start : start + size]) for start, size in groups[first : first + 100]]
        empty = [pa.nulls(len(some), k) for k in (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.bool_())]
        yield pa.RecordBatch.from_arrays([*empty, pa.array(some, pa.binary())], names)


def _all_earlier(wanted, percent: int):
    """The ``wanted`` lines, each with all earlier likely matches under a key in one value."""

    def earlier(batches):
        for batch in batches:
            found = []
            for group in batch["members"]:
                rows = _records(group.as_py(), MEMBER)
                columns, places = _columns(rows), np.empty(len(rows), PLACE)
                places["doc"], places["line"] = rows["doc"], rows["line"]
                for at in np.flatnonzero(wanted.value[_line_hash(rows["doc"], rows["line"])]).tolist():
                    likely = _likely(columns, np.full(at, at), np.arange(at), percent)
                    if likely.any():
                        found.append((*places[at].tolist(), places[:at][likely].tobytes()))
            yield _table(found, {"doc_id": pa.int64(), "line": pa.int32(), "earlier": pa.binary()})

    return earlier


def _table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))


def _matching(rows: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Places of the lines of ``met`` (doc_id, line, earlier) that match one of their earlier ones.

    Earlier lines are dealt to blocks.  Each line goes once to every block that holds
    some of its earlier ones and is compared there, so pairs never become rows.
    """
    spark = rows.sparkSession
    with passing_tables(spark):
        met = stored(met, "later")

        def listed(batches):
            for batch in batches:
                places = np.unique(np.frombuffer(b"".join(batch["earlier"].to_pylist()), PLACE))
                yield pa.RecordBatch.from_arrays([pa.array(places["doc"].copy()), pa.array(places["line"].astype(np.int32))], ["doc_id", "line"])

        earlier = stored(met.mapInArrow(listed, "doc_id long, line int").distinct(), "earlier")
        blocks = 1 + earlier.count() // LINES_IN_BLOCK

        def dealt(batches):
            for batch in batches:
                found = []
                for doc, line, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    places = np.frombuffer(places, PLACE)
                    block = _line_hash(places["doc"], places["line"]) % blocks
                    found += [(b, doc, line, places[block == b].tobytes()) for b in np.unique(block).tolist()]
                yield _table(found, {"block": pa.int32(), "doc_id": pa.int64(), "line": pa.int32(), "earlier": pa.binary()})

        def placed(batches):
            for batch in batches:
                block = _line_hash(batch["doc_id"].to_numpy(), batch["line"].to_numpy()) % blocks
                yield pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), *batch.columns], ["block", *batch.schema.names])

        def compare(batches):
            hasher, block, known = WordHasher(), None, {}
            for batch in batches:
                sets, found = WordSets(hasher, batch["words"], 0), []
                columns = (batch[c].to_pylist() for c in ("block", "doc_id", "line", "earlier"))
                for own, doc, line, lists, start, size in zip(*columns, sets.starts.tolist(), sets.sizes.tolist(), strict=True):
                    if own != block:
                        block, known = own, {}
                    words = sets.words[start : start + size]
                    if lists is None:
                        known[doc, line] = words
                    elif _matches_any(words, [known[p] for p in np.unique(np.frombuffer(b"".join(lists), PLACE)).tolist()], percent):
                        found.append((doc, line))
                yield _table(found, {"doc_id": pa.int64(), "line": pa.int32()})

        texts = _texts(rows, earlier.unionAll(met.select("doc_id", "line")).distinct())
        lists = met.mapInArrow(dealt, "block int, doc_id long, line int, earlier binary")
        lists = lists.groupBy("block", "doc_id", "line").agg(F.collect_list("earlier").alias("earlier"))
        later = lists.join(texts, ["doc_id", "line"]).select("block", "doc_id", "line", "words", "earlier")
        held = texts.join(earlier, ["doc_id", "line"], "left_semi").mapInArrow(placed, "block int, doc_id long, line int, words string")
        both = held.withColumn("earlier", F.lit(None).cast("array<binary>")).unionAll(later)
        both = both.repartition(shuffle_parts(spark), "block").sortWithinPartitions("block", F.col("earlier").isNotNull())
        return stored(both.mapInArrow(compare, "doc_id long, line int").distinct(), "matched", keep=True)


def _matches_any(words: np.ndarray, others: list[np.ndarray], percent: int) -> bool:
    """Whether a set of sorted words matches one of ``others``."""
    for first in range(0, len(others) if len(words) else 0, 1000):
        some = others[first : first + 1000]
        sizes, all_words = np.array([len(o) for o in some]), np.concatenate(some)
        shared = words[np.minimum(np.searchsorted(words, all_words), len(words) - 1)] == all_words
        both = np.bincount(np.repeat(np.arange(len(some)), sizes)[shared], minlength=len(some))
        if (100 * both >= percent * (len(words) + sizes - both)).any():
            return True
    return False


def _texts(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Text of the lines at ``places`` (doc_id, line), as ``words``."""
    wanted = rows.sparkSession.sparkContext.broadcast(_bits(places))

    def pick(batches):
        for batch in batches:
            docs, lines, texts = _lines(batch)
            own = np.flatnonzero(wanted.value[_line_hash(docs, lines)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[own]), pa.array(lines[own], pa.int32()), texts.take(pa.array(own)).cast(pa.string())], ["doc_id", "line", "words"]
            )

    picked = rows.mapInArrow(pick, "doc_id long, line int, words string").join(places, ["doc_id", "line"])
    return stored(picked.dropDuplicates(["doc_id", "line"]), "wanted")


def _verified(rows: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Whether the lines of each pair match: (doc_id, line, more, same)."""
    with passing_tables(rows.sparkSession):
        pairs = stored(pairs, "candidates")
        ends = pairs.select("doc_id", "line").unionAll(pairs.select("other_doc", "other_line")).distinct()

        def verify(batches):
            hasher = WordHasher()
            for batch in batches:
                x, y = (WordSets(hasher, batch[c], 0) for c in ("words", "others"))
                x_words, y_words = ((np.repeat(s.lines.astype(np.uint64), s.sizes) << WORD_BITS) | s.words for s in (x, y))
                shared = np.intersect1d(x_words, y_words, assume_unique=True) >> WORD_BITS
                both = np.bincount(shared.astype(np.int64), minlength=batch.num_rows)
                same = 100 * both >= percent * (x.sizes + y.sizes - both)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "line", "more")), pa.array(same, pa.bool_())], ["doc_id", "line", "more", "same"])

        lines = _texts(rows, ends)
        others = lines.withColumnsRenamed({"doc_id": "other_doc", "line": "other_line", "words": "others"})
        met = pairs.join(lines, ["doc_id", "line"]).join(others, ["other_doc", "other_line"])
        met = met.select("doc_id", "line", "more", "words", "others")
        return stored(met.mapInArrow(verify, "doc_id long, line int, more boolean, same boolean"), "matched", keep=True)
