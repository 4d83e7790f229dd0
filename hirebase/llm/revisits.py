"""Web captures answered "not modified": each revisit gets the response that it stands for.

A crawler that asks with a validator (an entity tag or a modification time) may
get an answer without a body.  Such a revisit refers to the latest earlier full
response for the same address.  If the validators agree, the stored headers are
brought up to date with those that such an answer may change.

The search is an as-of join in three steps, so that an address with very many
captures doesn't meet in one task, even if all are of one day: within each minute
of an address, over one row per minute of a day, and over one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body or the connection; an answer without a body doesn't change them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """The address without fragment, default port and final slash; scheme and host in lower case, query sorted."""
    address = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(address, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    path = F.regexp_replace(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)", 1), "/$", "")
    query = F.regexp_extract(address, r"\?(.*)$", 1)
    ordered = F.array_join(F.array_sort(F.split(query, "&")), "&")
    full = F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), ordered)).otherwise(""))
    return F.when(host == "", address).otherwise(full)


def lower_keys(headers: Column) -> Column:
    """Headers by name in lower case; of names that differ in case only, the last in order of name stays."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    latest = F.filter(F.transform(entries, lambda e, i: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"), i.alias("i"))),
                      lambda e: ~F.array_contains(F.slice(names, e["i"] + 2, F.size(names) + 1), e["key"]))
    return F.map_from_entries(F.transform(latest, lambda e: F.struct(e["key"], e["value"])))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id, url, captured_at, refers_to, outcome, payload_digest, headers``.

    ``captures`` has ``record_id, url, captured_at`` (timestamp), ``kind``
    (``response`` or ``revisit``), ``status``, ``headers`` (map) and
    ``payload_digest``; further columns are ignored.  Full responses have kind
    ``response`` and status 200.  ``outcome`` is

    - ``resolved``: the latest strictly earlier full response of the address agrees
      with the revisit's entity tag or, where it has none, with its modification time;
    - ``changed``: there is one, but no validator of both agrees; headers and digest are the revisit's own;
    - ``missing``: there is none, or address or time is NULL; likewise.

    Of full responses at the same instant the one with the largest id counts.
    ``record_id`` identifies a record; rows that repeat one are taken as one record.
    Rows without an id are a record each: every such revisit has its own row in the
    result, and one that stands for a response without an id has NULL in ``refers_to``.
    """
    fields = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", F.unix_micros("captured_at").alias("time"),
        ((F.col("kind") == "response") & (F.col("status") == 200)).alias("full"), (F.col("kind") == "revisit").alias("revisit"),
        lower_keys(F.col("headers")).alias("headers"), "payload_digest")
    # Rows without an id go by their content; equal ones are counted and dealt out again at the end.
    content = F.sha2(F.to_json(F.struct("url", "time", "full", "revisit", F.map_entries("headers").alias("headers"), "payload_digest")), 256)
    record = F.struct("record_id", F.when(F.col("record_id").isNull(), content).alias("content"))
    rows = (fields.groupBy(record.alias("record")).agg(F.first(F.struct(*fields.columns)).alias("row"), F.count(F.lit(1)).alias("n"))
            .select("record", "row.*", F.when(F.col("row.record_id").isNull(), F.col("n")).otherwise(1).cast("int").alias("copies")))
    timed = (rows.where("url is not null and time is not null and (full or revisit)")
             .select("record", "url", "time", "revisit", F.floor(F.col("time") / 60_000_000).alias("minute"),
                     F.when(F.col("full"), F.struct("time", "record")).alias("response")))
    per_minute = (timed.groupBy("url", "minute").agg(F.max("response").alias("last"))
                  .withColumn("day", F.floor(F.col("minute") / 1440)))
    per_day = per_minute.groupBy("url", "day").agg(F.max("last").alias("last"))
    before = (Window.unboundedPreceding, -1)
    days = per_day.select("url", "day", F.max("last").over(Window.partitionBy("url").orderBy("day").rowsBetween(*before)).alias("of_days"))
    of_minutes = F.max("last").over(Window.partitionBy("url", "day").orderBy("minute").rowsBetween(*before))
    carried = (per_minute.withColumn("of_minutes", of_minutes).join(days, ["url", "day"])
               .select("url", "minute", F.coalesce("of_minutes", "of_days").alias("carried")))
    same_minute = Window.partitionBy("url", "minute").orderBy("time").rangeBetween(*before)
    latest = (timed.withColumn("latest", F.max("response").over(same_minute)).where("revisit").join(carried, ["url", "minute"])
              .select("record", F.coalesce("latest", "carried")["record"].alias("source")))
    sources = rows.where("full").select(F.col("record").alias("source"), F.lit(0).alias("_spread"), F.col("headers").alias("stored"),
                                        F.col("payload_digest").alias("stored_digest"))
    # Revisits without a response match nothing; a hash beside their NULL keeps them from meeting in one task.
    spread = F.when(F.col("source").isNull(), F.hash("record")).otherwise(0)
    joined = (rows.where("revisit").drop("full", "revisit", "time").join(latest, "record", "left").withColumn("_spread", spread)
              .join(sources, ["source", "_spread"], "left").drop("_spread").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))))
    tag, stored_tag = F.col("headers")["etag"], F.col("stored")["etag"]
    agrees = F.when(tag.isNotNull(), F.regexp_replace(tag, "^W/", "") == F.regexp_replace(stored_tag, "^W/", "")).otherwise(
        F.col("headers")["last-modified"] == F.col("stored")["last-modified"])
    resolved = F.col("source").isNotNull() & F.coalesce(agrees, F.lit(False))
    permitted = F.map_filter("headers", lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(permitted), name))
    return joined.select(
        "record_id", "url", "captured_at", F.col("source.record_id").alias("refers_to"),
        F.when(F.col("source").isNull(), "missing").when(resolved, "resolved").otherwise("changed").alias("outcome"),
        F.when(resolved, F.col("stored_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.when(resolved, F.map_concat(kept, permitted)).otherwise(F.col("headers")).alias("headers"))
