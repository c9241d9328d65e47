"""Captured pages judged by the filter lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: The host stands after ``//`` and a user name, before a port, path, query or fragment.
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/\\?#]*@)?(\[[^\]/\\?#]*\]|[^/\\?#:@]*?)\s*(?:[:/\\?#]|$)"


def host(url: Column | str) -> Column:
    """The lower-case host of a URL without a final dot; null where there is none.

    Crawled URLs often break the URI syntax, so the rest of the URL isn't checked.
    """
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), F.lit(""))


def listing_periods(entries: DataFrame) -> DataFrame:
    """When each domain was listed: ``domain``, ``listed_from`` and ``listed_until`` (excluded).

    ``entries`` has ``domain``, ``dated`` and ``listed``: true from the day that
    puts the domain on the list, false from the day that takes it off. A period
    without an end has a null ``listed_until``. Entries that repeat the state
    before them change nothing; of entries with the same date, a listing wins.
    Entries with a null are ignored.
    """
    order = Window.partitionBy("domain").orderBy("dated")
    known = entries.where("domain is not null and dated is not null and listed is not null")
    days = known.groupBy(F.lower("domain").alias("domain"), "dated").agg(F.max("listed").alias("listed"))
    changes = days.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed <> before")
    periods = changes.withColumn("listed_until", F.lead("dated").over(order)).where("listed")
    return periods.select("domain", F.col("dated").alias("listed_from"), "listed_until")


#: Every host has a top-level domain, so their entries are spread over this many join keys.
TOP_LEVEL_KEYS = 1024


def _spread(domain: Column, number: Column) -> Column:
    """The part of a domain's join key that deals out top-level domains; 0 for all others."""
    return F.when(F.contains(domain, F.lit(".")), 0).otherwise(number).cast("int")


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture with whether its host was listed at ``fetched_at``.

    Reads ``page_id``, ``url`` and ``fetched_at``. A listed domain covers its
    subdomains. Adds ``blocked``, and the ``listed_domain`` that covers the host
    most closely with its ``listed_from``. Captures without a host or a time are
    not blocked. Repeated captures stay repeated.
    """
    rows = captures.select("page_id", "url", "fetched_at", host("url").alias("host"))
    labels = F.split("host", "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    visits = rows.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    dealt = F.pmod(F.xxhash64("host", "fetched_at"), F.lit(TOP_LEVEL_KEYS))
    named = visits.withColumn("domain", F.explode(domains)).withColumn("key", _spread(F.col("domain"), dealt))
    keys = F.sequence(F.lit(0), _spread(F.col("domain"), F.lit(TOP_LEVEL_KEYS - 1)))
    periods = listing_periods(entries).withColumn("key", F.explode(keys))
    active = (F.col("listed_from") <= F.col("fetched_at")) & (F.col("listed_until").isNull() | (F.col("fetched_at") < F.col("listed_until")))
    closest = F.max_by(F.struct("domain", "listed_from"), F.length("domain"))
    found = (
        named.join(periods, ["domain", "key"])
        .where(active)
        .groupBy(F.col("host").alias("listed_host"), F.col("fetched_at").alias("at"))
        .agg(closest.alias("entry"))
    )
    same = (F.col("host") == F.col("listed_host")) & (F.col("fetched_at") == F.col("at"))
    return rows.join(found, same, "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.col("entry").isNotNull().alias("blocked"),
        F.col("entry.domain").alias("listed_domain"),
        F.col("entry.listed_from").alias("listed_from"),
    )
