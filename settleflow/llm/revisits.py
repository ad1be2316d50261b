"""Resolve "not modified" captures of a web archive to the full responses they stand for.

A crawler that is told that a page has not changed stores a revisit without a
body.  Its content is that of the latest earlier full response for the same
canonical URL, provided that the validators agree, with the headers that the
revisit renews.

A page's captures are matched within blocks of time.  Archive dates have whole
seconds, and captures of one page and second are merged first, so a block is
never larger than its seconds, however often a page was fetched.  The latest
response of each block is then carried on to the page's later blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 4096
FULL, REVISIT = 200, 304
# Headers that a 304 response may renew in the stored response (RFC 9110, 15.4.5, and Last-Modified).
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Drops the scheme, "www.", the default port, the fragment and a final slash,
    lower-cases the host and sorts the query's parameters.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    plain = F.regexp_replace(plain, r"^(?i:https?)://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r"^www\d?\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Match each revisit in ``captures`` with its full response.

    ``captures`` has record_id (bigint), url, captured_at (timestamp), status,
    headers (map of lower-case names) and payload_digest.  Rows with status 304
    are revisits and rows with status 200 full responses; others are ignored.
    Returns a row for each revisit: record_id, url_key, captured_at, outcome,
    source_id (the full response's record_id), payload_digest and headers.

    ``outcome`` is "resolved"; "changed" if a validator that both captures have
    (etag without its weak mark, else last-modified) differs, in which case
    source_id names the response but there is no digest; or "missing" if no
    earlier full response exists.  Without a common validator the response
    stands.  Earlier means an earlier second; of several responses in a second,
    the one with the largest record_id counts.  Revisits with a null url or time
    are "missing"; null headers are empty; repeated rows are each answered.
    """
    keyed = captures.where(F.col("status").isin(FULL, REVISIT)).select(
        "record_id",
        canonical_url(F.col("url")).alias("url_key"),
        "captured_at",
        F.unix_seconds(F.col("captured_at").cast("timestamp")).alias("second"),
        "status",
        F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"),
        "payload_digest",
    )
    revisits = keyed.where(F.col("status") == REVISIT).drop("status", "payload_digest")
    response = F.struct(F.col("record_id").alias("source_id"), F.map_entries("headers").alias("stored"), F.col("payload_digest").alias("digest"))
    is_full = F.col("status") == FULL
    points = keyed.where("url_key is not null and second is not null").groupBy("url_key", "second")
    points = points.agg(F.max(F.when(is_full, response)).alias("response"), F.max(~is_full).alias("asked"))
    points = points.withColumn("block", F.floor(F.col("second") / BLOCK_SECONDS))

    within = Window.partitionBy("url_key", "block").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    near = points.withColumn("near", F.last("response", ignorenulls=True).over(within)).where("asked")
    along = Window.partitionBy("url_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = points.groupBy("url_key", "block").agg(F.max_by("response", F.when(F.col("response").isNotNull(), F.col("second"))).alias("latest"))
    blocks = blocks.select("url_key", "block", F.last("latest", ignorenulls=True).over(along).alias("far"))
    answers = near.join(blocks, ["url_key", "block"]).select("url_key", "second", F.coalesce("near", "far").alias("response"))
    return _merged(revisits.join(answers, ["url_key", "second"], "left"))


def _merged(rows: DataFrame) -> DataFrame:
    """Check validators and merge headers."""
    stored = F.map_from_entries("response.stored")
    rows = rows.withColumn("stored", F.coalesce(stored, F.create_map().cast("map<string,string>")))

    def differs(name: str, clean=lambda c: c) -> Column:
        return clean(F.col("headers")[name]) != clean(F.col("stored")[name])

    changed = F.coalesce(differs("etag", lambda c: F.regexp_replace(c, "^W/", "")), differs("last-modified"), F.lit(False))
    outcome = F.when(F.col("response").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    renewed = F.map_filter("headers", lambda name, _: name.isin(*RENEWED))
    kept = F.map_filter("stored", lambda name, _: ~F.map_contains_key(F.col("renewed"), name))
    resolved = F.col("outcome") == "resolved"
    return rows.withColumns({"outcome": outcome, "renewed": renewed}).select(
        "record_id",
        "url_key",
        "captured_at",
        "outcome",
        F.col("response.source_id").alias("source_id"),
        F.when(resolved, F.col("response.digest")).alias("payload_digest"),
        F.when(resolved, F.map_concat(kept, F.col("renewed"))).otherwise(F.col("headers")).alias("headers"),
    )
