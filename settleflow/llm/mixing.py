"""Mix the sources of a corpus to target shares of its words.

Each document gets a rate, the number of times that the mix should take it.
Rates are the ones nearest to one in relative entropy, weighted by words, for
which every source meets its target.  Such rates are exponents of one multiplier
for each source, and Newton steps on the convex dual find the multipliers.
Rates are then rounded into whole copies, in order of document size, so that the
rounding errors of a source cancel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settleflow.llm.storage import prepared, stored

WEIGHTS = (5.0, 2.0, 1.0)
LIMIT = 3
STEPS = 60  # of Newton's method, which converges in about ten
WHOLE_SHARE = 0.02
GROUP_ROWS = 500


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """How many words of each row of ``docs`` (doc_id, text, source) the mix takes.

    Sources in code-point order, null last, weigh ``weights``, repeated.  They
    share all words by weight; none gets over ``limit`` times its own, and the
    others share what is left over.  Returns doc_id, source, size (words of the
    text), source_size, target and rate (of its source), copies and taken.

    ``copies`` whole copies are taken, and ``taken`` counts their words.  A
    document of more than ``WHOLE_SHARE`` of its source's target is instead
    taken at its exact rate: the last copy is cut, and ``taken`` says after how
    many words.  So a source misses its target by at most about that share.
    Texts without words have size and taken 0.  Repeated rows count each time.
    """
    prepared(docs.sparkSession)
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "sizes")
    return spread_copies(sizes, source_rates(sizes, weights, limit))


def source_rates(sizes: DataFrame, weights: tuple, limit: int) -> DataFrame:
    """Target and rate of each source: (source, source_size, target, rate)."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    totals = stored(totals.withColumn("weight", weight), "sources")
    level = 0.0  # words for each unit of weight
    while True:
        full = F.col("weight") * level >= F.col("source_size") * limit if level else F.lit(False)
        kept, weighing, size = totals.agg(
            F.sum(F.when(full, F.col("source_size") * limit).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
            F.sum("source_size"),
        ).first()
        if not weighing or (size - kept) / weighing <= level:
            break
        level = (size - kept) / weighing
    target = F.least(F.col("weight") * level, (F.col("source_size") * limit).cast("double"))
    # Dual: sum(size) * exp(m) - target * m, convex in the multiplier m.
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(STEPS)),
        F.lit(0.0),
        lambda m, _: m + F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("target") / (F.col("source_size") * F.exp(m)) - 1)),
    )
    rate = F.when(F.col("target") > 0, F.least(F.exp(steps), F.lit(float(limit)))).otherwise(0.0)
    return totals.withColumn("target", target).select("source", "source_size", "target", rate.alias("rate"))


def spread_copies(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """Round the rates of documents into copies."""
    rates = rates.withColumnRenamed("source", "of")
    rows = sizes.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    cut = F.col("size") > F.col("target") * WHOLE_SHARE
    exact = rows.where(cut).withColumn("taken", F.round(F.col("rate") * F.col("size")).cast("long"))
    exact = exact.withColumn("copies", F.floor(F.col("taken") / F.col("size")))

    # Number the rest of each source by size.  Groups of similar sizes are split
    # until none is large, and only their counts are summed along a source.
    rows = rows.where(~cut).withColumn("about", F.floor(F.log2(F.col("size") + F.lit(1.0)) * 8).cast("int"))
    many = rows.groupBy("source", "about").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups")).withColumnsRenamed({"source": "s", "about": "a"})
    rows = rows.join(many, F.col("source").eqNullSafe(F.col("s")) & (F.col("about") == F.col("a"))).drop("s", "a")
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.col("groups")).cast("int")).drop("groups")
    counts = rows.groupBy("source", "about", "group").agg(F.count("*").alias("n"))
    along = Window.partitionBy("source").orderBy("about", "group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        F.col("source").alias("s"), F.col("about").alias("a"), F.col("group").alias("g"), F.coalesce(F.sum("n").over(along), F.lit(0)).alias("before")
    )
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("about") == F.col("a")) & (F.col("group") == F.col("g"))
    inside = F.row_number().over(Window.partitionBy("source", "about", "group").orderBy("size", "doc_id"))
    place = F.col("before") + F.col("place")
    copies = F.floor(F.col("rate") * place + 0.5) - F.floor(F.col("rate") * (place - 1) + 0.5)
    whole = rows.withColumn("place", inside).join(before, same).withColumn("copies", copies)
    whole = whole.withColumn("taken", F.col("copies") * F.col("size"))
    columns = ["doc_id", "source", "size", "source_size", "target", "rate", "copies", "taken"]
    return whole.select(columns).unionAll(exact.select(columns))


def mixed_documents(docs: DataFrame, weights: tuple = WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; a cut copy keeps its first words."""
    taken = mix_sources(docs, weights, limit).where("taken > 0").dropDuplicates(["doc_id"])
    taken = taken.select(F.col("doc_id").alias("_of"), F.col("copies").alias("_copies"), (F.col("taken") - F.col("copies") * F.col("size")).alias("_rest"))
    count = F.col("_copies") + (F.col("_rest") > 0).cast("long")
    rows = docs.join(taken, F.col("doc_id") == F.col("_of")).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), count)))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    start = F.array_join(F.slice(words, F.lit(1), F.col("_rest").cast("int")), "")
    text = F.when(F.col("_copy") > F.col("_copies"), start).otherwise(F.col("text"))
    return rows.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
