"""The prefixes that conversations share, as a trie of their turns.

Turns become ids in positional columns, ``SLOTS`` to a row, and one ROLLUP over
these columns aggregates all prefixes of a row together.  A longer conversation
continues in further rows.  Those are grouped by the node that the row before
ended in as well, so all rows are rolled up at once, for any length.

A node is known by its depth and by the sum of one hash for each turn and
position before it.  Sums can be built up in parts, so a very long conversation
is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settleflow.llm.storage import prepared, stored
from settleflow.operators.running import running

SLOTS = 8
LIMIT = 1 << 59  # keys are sums modulo this; SLOTS + 1 of them fit a bigint
NODE = ["depth", "key_a", "key_b"]


def _hash(depth: Column, turn: Column, lane: int) -> Column:
    """Share of one turn in the key of the nodes below it; 0 for an empty slot."""
    return F.when(turn["a"].isNull(), 0).otherwise(F.xxhash64(F.lit(lane), depth, turn["a"], turn["b"]).bitwiseAND(LIMIT - 1))


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, a, b, bytes): the turns as 128-bit ids and text sizes, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("second"), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    return running(rows, ["conv_id"], ["turn", "a", "b"]).drop("turn")


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for every ``SLOTS`` turns of a conversation: what stands before them, and the turns t0, t1, ..."""
    slot = (F.col("position") - 1) % SLOTS
    found = {f"{c}{i}": F.max(F.when(slot == i, F.col(c))) for i in range(SLOTS) for c in ("a", "b", "bytes")}
    rows = turns.groupBy("conv_id", F.floor((F.col("position") - 1) / SLOTS).alias("block")).agg(*(v.alias(k) for k, v in found.items()))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(silent.join(rows.select("conv_id").distinct(), "conv_id", "left_anti").withColumn("block", F.lit(0)), True)
    slots = [F.struct(*(F.col(f"{c}{i}").alias(c) for c in ("a", "b", "bytes"))) for i in range(SLOTS)]
    rows = rows.select("conv_id", "block", *(s.alias(f"t{i}") for i, s in enumerate(slots)))
    turns_of = [F.col(f"t{i}") for i in range(SLOTS)]
    add = lambda parts: reduce(Column.__add__, parts)
    own = {f"key_{k}": add(_hash(F.col("block") * SLOTS + i + 1, t, lane) for i, t in enumerate(turns_of)) for lane, k in enumerate("ab")}
    own["bytes"] = add(F.coalesce(t["bytes"], F.lit(0)) for t in turns_of)
    summed = running(rows, ["conv_id"], ["block"], {k: v.cast("decimal(20,0)") for k, v in own.items()})
    before = {k: (F.col(k) - v) % LIMIT if k != "bytes" else F.col(k) - v for k, v in own.items()}
    return summed.withColumns({k: v.cast("long") for k, v in before.items()}).drop("position")


def _rolled_up(blocks: DataFrame, figures: str) -> DataFrame:
    """``figures`` of the conversations through each node, with the node's key, its parent's key, and text sizes."""
    slots = ", ".join(f"t{i}" for i in range(SLOTS))
    rows = blocks.sparkSession.sql(
        f"""SELECT block, key_a, key_b, bytes AS bytes_before, {slots}, {SLOTS} - bit_count(grouping_id()) AS level, {figures}
            FROM {{blocks}} GROUP BY block, key_a, key_b, bytes, ROLLUP({slots})""",
        blocks=blocks,
    )
    turns = [F.col(f"t{i}") for i in range(SLOTS)]
    # A row's first level repeats the node before it, but for the root.  Levels past a conversation's end are no nodes.
    ends = F.lit(False)
    for i, turn in enumerate(turns):
        ends |= (F.col("level") == i + 1) & turn["a"].isNull()
    rows = rows.where(((F.col("level") > 0) | (F.col("block") == 0)) & ~ends)
    depth = F.col("block") * SLOTS + F.col("level")
    out = {"depth": depth}
    for lane, key in enumerate(("key_a", "key_b")):
        shares = [_hash(F.col("block") * SLOTS + i + 1, t, lane) for i, t in enumerate(turns)]
        above = [F.when(F.col("level") > i + 1, s).otherwise(0) for i, s in enumerate(shares)]
        whole = [F.when(F.col("level") > i, s).otherwise(0) for i, s in enumerate(shares)]
        out[f"up_{key[-1]}"] = reduce(Column.__add__, above, F.col(key)) % LIMIT
        out[key] = reduce(Column.__add__, whole, F.col(key)) % LIMIT
    sizes = [F.coalesce(t["bytes"], F.lit(0)) for t in turns]
    out["bytes_above"] = reduce(Column.__add__, (F.when(F.col("level") > i + 1, s).otherwise(0) for i, s in enumerate(sizes)), F.col("bytes_before"))
    out["bytes"] = reduce(Column.__add__, (F.when(F.col("level") == i + 1, s).otherwise(0) for i, s in enumerate(sizes)))
    names = [c for c in rows.columns if c not in (*out, "block", "level", "bytes_before", *(f"t{i}" for i in range(SLOTS)))]
    return rows.select(*(v.alias(k) for k, v in out.items()), *names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All distinct prefixes of the conversations in ``turns`` (conv_id, turn, role, text), and where each one ends.

    The first result has a row for every node.  depth, key_a and key_b identify
    it.  conv_id is the smallest conversation through it, and parent_conv_id that
    of the node above (null for the root).  n_convs counts conversations through
    it, n_children the nodes right below, and n_leaves the childless nodes from it
    on down.  saved_bytes is what sharing saves there: for each node, the size of
    its last text times all conversations through it but one.  The second result
    maps each conv_id to the depth and keys of its last node.

    Turns are ordered by ``turn``, nulls first, and rows that tie by their content.
    Null roles and texts are empty; rows without a conv_id are left out; repeated
    rows are turns of their own.  Ids in ``conversations`` without any turn end at
    the root.  Without conversations there is no node.
    """
    spark = prepared(turns.sparkSession)
    numbered = stored(_numbered_turns(turns), "turns")
    blocks = stored(_blocks(numbered, conversations), "turn-blocks")
    nodes = stored(_rolled_up(blocks, "min(conv_id) AS conv_id"), "trie-nodes")
    above = {"up_a": "key_a", "up_b": "key_b"}
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *(F.col(k).alias(v) for k, v in above.items())).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-nodes")

    # A conversation is the smallest one of all nodes from some depth on.  Up to there it repeats smaller ones: those texts are saved.
    own = nodes.groupBy("conv_id").agg(F.sum("bytes").alias("own"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    sizes = numbered.groupBy("conv_id").agg(F.sum("bytes").alias("size"))
    figures = blocks.select("conv_id").distinct().join(sizes, "conv_id", "left").join(own, "conv_id", "left").fillna(0)
    figures = figures.select("conv_id", (F.col("size") - F.col("own")).alias("repeated"), "leaves")
    sums = _rolled_up(
        blocks.join(figures, "conv_id"),
        "count(*) AS n_convs, sum(leaves) AS n_leaves, sum(repeated) AS repeated, min(repeated) AS least_repeated",
    )
    saved = F.col("repeated") - F.col("least_repeated") - (F.col("n_convs") - 1) * F.col("bytes_above")
    sums = sums.select(*NODE, "n_convs", "n_leaves", saved.alias("saved_bytes"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(v).alias(k) for k, v in above.items()), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(sums, NODE).join(parents, ["depth", *above], "left")
    last = [F.sum(_hash(F.col("position"), F.struct("a", "b"), lane).cast("decimal(20,0)")) % LIMIT for lane in (0, 1)]
    ends = numbered.groupBy("conv_id").agg(F.count("*").alias("depth"), *(k.cast("long").alias(n) for k, n in zip(last, NODE[1:], strict=True)))
    ends = blocks.select("conv_id").distinct().join(ends, "conv_id", "left").fillna(0)
    return trie.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), ends
