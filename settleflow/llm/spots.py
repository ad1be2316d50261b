"""Fingerprints of documents from spots: content words that follow common words.

Every common word, and every start of a line, is an anchor.  The next content
words after it, other common words skipped, make one signature.  Text that pages
share in their frames has few common words, so signatures describe the prose.  A
document's fingerprint is the set of its signatures, and two fingerprints are as
alike as the Jaccard similarity of their sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHAIN = 2
BLOCK_ROWS = 4096
# Frequent function words of English, German, French and Spanish.
COMMON = (
    "a an and are as at be by for from in is it of on or that the this to was what with "
    "auf aus das dem den der des die ein eine für ist mit nicht sich sie und von zu "
    "au avec ce dans de des du elle en est et il la le les par pas pour que qui un une "
    "al con del el las lo los no por se su una y"
).split()
ANCHOR = "¶"  # stands for the start of a line


def signatures(text: Column) -> Column:
    """The sorted set of signatures of a text, as 32-bit hashes."""
    lines = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text)), "\n", f" {ANCHOR} ")
    words = F.concat(F.regexp_replace(lines, rf"[^\p{{L}}\p{{N}}{ANCHOR}]+", " "), F.lit(" "))
    # Common words go, and leave a mark on the content word after them.  Two steps, since
    # a repeated group of alternatives would take stack space for each word of a long run.
    marked = F.regexp_replace(words, rf" (?:{'|'.join(sorted(set(COMMON)))}|{ANCHOR})(?= )", "*")
    marked = F.regexp_replace(marked, r"\*+ ", " *")
    chains = F.regexp_extract_all(marked, F.lit(rf"\*(?=([^ ]+(?: [^ ]+){{0,{CHAIN - 1}}}))"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, "*", "")))))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of signatures; 0 if it is below ``least``.

    Sets whose sizes already rule ``least`` out are not compared.  Two empty
    sets are alike.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    exact = both / (small + large - both)
    return F.when(large == 0, 1.0).when((small == 0) | (small < large * least), 0.0).otherwise(F.when(exact >= least, exact).otherwise(0.0))


def fingerprint(spots: Column) -> Column:
    """A set of signatures as text: eight hexadecimal digits for each."""
    return F.array_join(F.transform(spots, lambda s: F.right(F.concat(F.lit("0000000"), F.hex(s)), F.lit(8))), "")


def following(docs: DataFrame) -> DataFrame:
    """The next smaller doc_id of each doc_id; the largest one follows the smallest.

    Ids are ordered within blocks of their range, and blocks by their ends, so
    no task sees all ids.
    """
    ids = docs.where("doc_id is not null").select("doc_id").distinct()
    low, high, count = ids.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    if not count:
        return ids.withColumn("next_id", F.col("doc_id"))
    width = -(-(high - low + 1) // -(-count // BLOCK_ROWS))
    ids = ids.withColumn("block", F.floor((F.col("doc_id").cast("decimal(20,0)") - low) / width))
    order = Window.orderBy("block")
    before = ids.groupBy("block").agg(F.max("doc_id").alias("last")).select("block", F.lag("last").over(order).alias("before"))
    inside = F.lag("doc_id").over(Window.partitionBy("block").orderBy("doc_id"))
    return ids.withColumn("inside", inside).join(before, "block").select("doc_id", F.coalesce("inside", "before", F.lit(high)).alias("next_id"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text), and show how it bears an edit.

    The edited text has its last third replaced by as much of the start of the
    next document, in descending order of doc_id.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next
    (likeness of the text to its edited version and to the next document).

    Null texts are empty.  A lone document is its own next one.  Rows with a null
    doc_id are left out.  Where rows share a doc_id, each is compared with each
    row of the next doc_id.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    order = following(texts).join(texts.groupBy("doc_id").agg(F.max(third).alias("third")), "doc_id")
    order = order.withColumnsRenamed({"doc_id": "of", "next_id": "doc_id"})
    heads = texts.join(order, "doc_id").select(
        F.col("of").alias("doc_id"), F.left("text", F.col("third")).alias("head"), signatures(F.col("text")).alias("next_spots")
    )
    edited = F.concat(F.left("text", F.length("text") - third), F.left("head", third))
    rows = texts.join(heads, "doc_id").select("doc_id", F.length("text").cast("long").alias("n_chars"), "next_spots", "text", edited.alias("edited"))
    rows = rows.withColumns({"spots": signatures(F.col("text")), "edited_spots": signatures(F.col("edited"))})
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("spots")).alias("fingerprint"),
        fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )
