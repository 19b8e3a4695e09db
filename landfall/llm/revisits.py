"""Giving "not modified" captures of a web archive the content they refer to.

A crawler that is told "not modified" stores a revisit record without content.
The content is that of the latest earlier full response for the same address,
provided that the validators (entity tag, modification date) agree. Its headers
are updated by those of the revisit that may describe a stored response anew.

The as-of join runs over records sorted by address and time. Sorted ranges are
cut evenly, also within one address, so a page that makes up a large share of
all captures is spread over many tasks. Each task carries the latest response
along; what a range needs from earlier ones is passed on as one row per range.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import ensure_checkpoint_dir

# Header fields of a "not modified" response that say nothing about the stored one.
KEPT_FROM_STORED = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
FIELDS = ("id", "at", "etag", "modified")


def canonical_url(url: Column) -> Column:
    """One spelling for addresses that lead to the same page.

    Scheme, `www.`, default port, fragment, a slash at the end and tracking
    parameters (`utm_...`) are left out, the host is lower-cased, and the other
    parameters are sorted.
    """
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)https?://(www\d*\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.startswith("utm_")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def header_value(headers: Column, name: str) -> Column:
    """The first value of a header field, whose name is compared without case; null if there is none."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merge_headers(stored: Column, newer: Column) -> Column:
    """The stored header fields, with those replaced that `newer` has and may change."""
    allowed = F.filter(newer, lambda h: ~F.lower(h["name"]).isin(*KEPT_FROM_STORED))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)
    return F.coalesce(merged, stored)


def _carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each revisit the latest response before it in this range, and end with a row on the range itself."""
    part = TaskContext.get().partitionId()
    first_url = last_url = latest = None
    names = ["part", "url", "is_range", "is_open", "revisit", "response", "first_url"]

    def rows(found: list[tuple]) -> pa.RecordBatch:
        record = pa.struct([("id", pa.string()), ("at", pa.timestamp("us", "UTC")), ("etag", pa.string()), ("modified", pa.string())])
        kinds = [pa.int32(), pa.string(), pa.bool_(), pa.bool_(), record, record, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)

    for batch in batches:
        found = []
        for row in batch.to_pylist():
            url, record = row["url"], {k: row[k] for k in FIELDS}
            if last_url is None:
                first_url = url
            if url != last_url:
                last_url, latest = url, None
            if row["is_response"]:
                latest = record
            else:
                found.append((part, url, False, latest is None and url == first_url, record, latest, None))
        if found:
            yield rows(found)
    if last_url is not None:
        yield rows([(part, last_url, True, False, None, latest, first_url)])


def _latest_responses(records: DataFrame) -> DataFrame:
    """For each revisit the latest earlier response of its address: structs `revisit` and `response` (or null)."""
    order = ["url", "at", "is_response", "id"]  # at the same moment, revisits come first
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = "struct<id string, at timestamp, etag string, modified string>"
    schema = f"part int, url string, is_range boolean, is_open boolean, revisit {kind}, response {kind}, first_url string"
    carried = records.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_carry, schema).checkpoint()
    # What reaches a range from earlier ones: each range asks for its first address and then offers for its last.
    ranges = carried.where("is_range")
    asks = F.struct(F.lit(0).alias("turn"), F.col("first_url").alias("url"), F.lit(None).cast(kind).alias("offer"))
    offers = F.struct(F.lit(1).alias("turn"), "url", F.col("response").alias("offer"))
    events = ranges.select("part", F.explode(F.array(asks, offers)).alias("e")).select("part", "e.*")
    earlier = Window.partitionBy("url").orderBy("part", "turn").rowsBetween(Window.unboundedPreceding, -1)
    passed = events.withColumn("passed", F.last("offer", ignorenulls=True).over(earlier)).where("turn = 0").select("part", "passed")
    return (
        carried.where(~F.col("is_range"))
        .join(passed, "part", "left")
        .select("revisit", F.when(F.col("is_open"), F.col("passed")).otherwise(F.col("response")).alias("response"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The content of each revisit: one row per record that is one.

    `records` has `record_id`, `url`, `fetched_at` (timestamp), `is_revisit`,
    `status`, `headers` (array of name and value) and `payload`. Full responses
    are records with status 200 that are no revisits; others are ignored.

    Returns `record_id`, `url`, `fetched_at`, `outcome`, `response_id`,
    `response_at`, `headers` and `payload`. The outcome is `resolved`,
    `changed` (the latest earlier response has other validators, so its content
    isn't that of the revisit) or `missing` (there is none); only the first has
    headers and payload. A weak entity tag equals the strong one with its
    value. Without an entity tag on both sides the modification dates must be
    equal; a revisit with neither is resolved. A response of the same moment is
    not earlier; of several at one moment the one with the largest id is taken.
    Revisits without an address or a time are `missing`. Rows that repeat a
    record id are one record. Other columns are not read.
    """
    ensure_checkpoint_dir(records.sparkSession)
    tag = F.regexp_replace(F.trim(header_value(F.col("headers"), "etag")), "^W/", "")
    is_revisit = F.coalesce("is_revisit", F.lit(False))
    is_response = ~is_revisit & F.coalesce(F.col("status") == 200, F.lit(False))
    known = records.where(is_revisit | is_response)
    light = known.select(
        canonical_url(F.col("url")).alias("url"),
        F.col("fetched_at").alias("at"),
        is_response.alias("is_response"),
        F.col("record_id").cast("string").alias("id"),
        tag.alias("etag"),
        F.trim(header_value(F.col("headers"), "last-modified")).alias("modified"),
    )
    found = _latest_responses(light.where("url is not null and at is not null and id is not null"))
    revisit, response = F.col("revisit"), F.col("response")
    same = (
        F.when(revisit["etag"].isNotNull() & response["etag"].isNotNull(), revisit["etag"] == response["etag"])
        .when(revisit["modified"].isNotNull() & response["modified"].isNotNull(), revisit["modified"] == response["modified"])
        .otherwise(revisit["etag"].isNull() & revisit["modified"].isNull())
    )
    outcome = F.when(response.isNull(), "missing").when(same, "resolved").otherwise("changed")
    matched = found.select(revisit["id"].alias("_id"), outcome.alias("outcome"), response["id"].alias("response_id"), response["at"].alias("response_at"))
    own = known.where(is_revisit).select(F.col("record_id").cast("string").alias("_id"), "record_id", "url", "fetched_at", F.col("headers").alias("_newer"))
    stored = known.where(is_response).select(F.col("record_id").cast("string").alias("_stored"), F.col("headers").alias("_headers"), "payload")
    content = F.when(F.col("outcome") == "resolved", F.col("response_id"))
    return (
        own.dropDuplicates(["_id"])
        .join(matched.dropDuplicates(["_id"]), "_id", "left")
        .join(stored.dropDuplicates(["_stored"]), content == F.col("_stored"), "left")
        .select(
            "record_id",
            "url",
            "fetched_at",
            F.coalesce("outcome", F.lit("missing")).alias("outcome"),
            "response_id",
            "response_at",
            F.when(F.col("_stored").isNotNull(), merge_headers(F.col("_headers"), F.col("_newer"))).alias("headers"),
            "payload",
        )
    )
