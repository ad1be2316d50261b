"""Person master jobs: key-value pairs, lookups, modulo shards and keyed loads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.operators import keyed
from settleflow.operators.pairs import as_pairs, flatten_pairs, matching_pairs
from settleflow.operators.sharding import integer_key, mod_sharded
from settleflow.plans.common import default_buckets, output_root, read_table, source_state, table_name
from settleflow.sinks.keyed_table import KeyedTable

PAIR_KEY = ["id", "name"]
PAIR_VALUE = ["name", "id", "address"]

# Result SQL for the person jobs, over a view named person.
KV_PAIRS_SQL = """
SELECT struct_pack(id := id, name := name) AS key,
       struct_pack(name := name, id := id, address := address) AS value
FROM person
"""

KV_OBJECT_QUERY_SQL = """
SELECT struct_pack(id := id, name := name) AS key,
       struct_pack(name := name, id := id, address := address) AS value
FROM person
WHERE regexp_full_match(trim(id), '[+-]?[0-9]+')
  AND CAST(trim(id) AS HUGEINT) > 9 AND CAST(trim(id) AS HUGEINT) < 100
"""

KEY_LOOKUP_SQL = "SELECT name, id, address FROM person WHERE id = '7'"

MOD_SHARDED_SQL = """
SELECT CAST(CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+')
                 THEN ((CAST(trim(id) AS HUGEINT) % 36) + 36) % 36 ELSE 0 END AS INTEGER) AS shard,
       name, id, address
FROM person
"""

SAVED_PAIRS_SQL = "SELECT DISTINCT ON (id, name) name, id, address FROM person"

GENERATED_PERSONS_SQL = """
SELECT i || 'name' AS name, CAST(i AS VARCHAR) AS id, i || 'addr' AS address
FROM range(1, 20001) t(i)
"""


def person_pairs(person: DataFrame) -> DataFrame:
    """Persons as pairs: key (id, name), value (name, id, address)."""
    return as_pairs(person, PAIR_KEY, PAIR_VALUE)


def kv_pair_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the person table as key-value pairs keyed by (id, name)."""
    return person_pairs(read_table(spark, source_dir, "person"))


def kv_object_query(spark: SparkSession, source_dir: str, low: int = 9, high: int = 100) -> DataFrame:
    """Whole person entries whose id, read as an integer, lies strictly between the bounds."""
    ident = integer_key(F.col("value.id"))
    return matching_pairs(kv_pair_scan(spark, source_dir), (ident > low) & (ident < high))


def key_lookup(spark: SparkSession, source_dir: str, value: str = "7") -> DataFrame:
    """The person whose id equals ``value`` exactly as text.

    Persons are stored by id once for each state of their table; a lookup then
    reads the files of one bucket.
    """
    table = person_table(spark, "persons", source_dir, ("id",), "id")
    source = source_state(spark, source_dir, "person", table.buckets)
    if table.source(spark) != source:
        table.replace(keyed.placed(read_table(spark, source_dir, "person"), table), source)
    return table.lookup(spark, value).select("name", "id", "address")


def sql_mod_sharded(spark: SparkSession, source_dir: str, shards: int = 36) -> DataFrame:
    """Every person with the shard that a modulo-sharded template gives it."""
    person = read_table(spark, source_dir, "person")
    out = mod_sharded(person, integer_key(F.col("id")), shards)
    return out.select("shard", "name", "id", "address")


def person_table(spark: SparkSession, job: str, source_dir: str, key: tuple[str, ...], placement: str) -> KeyedTable:
    return KeyedTable(
        name=table_name(job, source_dir, "person"),
        root=os.path.join(output_root(spark, job, source_dir), "person"),
        key=key,
        placement=placement,
        buckets=default_buckets(spark),
    )


def save_pairs(pairs: DataFrame, table: KeyedTable) -> DataFrame:
    """Bulk-load (key, value) pairs into a keyed table, in place of what it held.

    Pairs that share a key are reduced to one, preferring the greatest value.
    """
    flat = flatten_pairs(pairs)
    order = [F.col(c).desc_nulls_last() for c in flat.columns]
    return keyed.load(flat, table, order, null_keys=True)


def kv_save_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk-load person pairs into an empty table keyed by (id, name)."""
    table = person_table(spark, "kv_save_pairs", source_dir, ("id", "name"), "id")
    return save_pairs(kv_pair_scan(spark, source_dir), table).select("name", "id", "address")
