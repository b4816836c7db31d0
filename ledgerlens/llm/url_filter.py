"""URL filtering against lists that change over time.

List entries are dated: a host, a parent domain or a path prefix is added one day and may be taken off another.
Each capture is judged by the entries in force when it was fetched, so a crawl filtered again later gives the
same rows, and a host listed only afterwards does not lose its earlier pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normal_url(url: Column) -> Column:
    """Host in lower case and path, without scheme, credentials, port, query and fragment."""
    bare = F.regexp_replace(F.trim(F.coalesce(url, F.lit(""))), r"^[A-Za-z][A-Za-z0-9+.-]*://|^//", "")
    bare = F.regexp_replace(bare, r"[?#][\s\S]*$", "")
    host = F.regexp_replace(F.regexp_replace(F.regexp_extract(bare, r"^[^/]*", 0), r"^.*@", ""), r":\d*$", "")
    return F.concat(F.lower(F.regexp_replace(host, r"\.$", "")), F.regexp_extract(bare, r"/[\s\S]*$", 0))


def keys_of(url: Column) -> Column:
    """What a list may name to match ``url``: its host, each parent domain, and every prefix of its path."""
    plain = normal_url(url)
    labels = F.split(F.regexp_extract(plain, r"^[^/]*", 0), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.split(F.regexp_replace(plain, "/+$", ""), "/+")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    return F.array_remove(F.array_distinct(F.concat(domains, prefixes)), "")


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated changes (list, entry, changed_at, listed) into intervals: list, key, valid_from, valid_to.

    An interval begins when an entry is added and ends at its next change; the last has no end. Of changes at
    one moment the removal counts last. Repeated additions give adjoining intervals; rows without entry or date
    are left out.
    """
    changes = entries.where("entry is not null and changed_at is not null").select(
        "list", F.regexp_replace(normal_url(F.col("entry")), "/+$", "").alias("key"), "changed_at", F.coalesce("listed", F.lit(False)).alias("listed")
    )
    single = changes.groupBy("list", "key", "changed_at").agg(F.min("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy("list", "key").orderBy("changed_at"))
    return single.select("list", "key", F.col("changed_at").alias("valid_from"), following.alias("valid_to"), "listed").where("listed").drop("listed")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture (page_id, url, fetched_at) by the entries in force at its fetch time.

    Returns page_id, fetched_at, ``matches`` (list and key of each entry that applies, sorted) and ``blocked``.
    Captures are joined as of their time by key; only distinct pairs of key and time meet the lists, so a host
    with very many pages costs no more than its distinct times. NULL urls and times match nothing; repeated rows are judged
    row by row.
    """
    rows = captures.select("page_id", "url", "fetched_at")
    wanted = rows.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    asked = wanted.select("url", "fetched_at", F.explode(keys_of(F.col("url"))).alias("key"))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (
        asked.join(validity(entries).withColumnRenamed("key", "_key"), (F.col("key") == F.col("_key")) & in_force)
        .groupBy("url", "fetched_at")
        .agg(F.array_sort(F.collect_set(F.struct("list", "key"))).alias("matches"))
    )
    none = F.array().cast(dict(hits.dtypes)["matches"])
    return rows.join(hits, ["url", "fetched_at"], "left").select(
        "page_id", "fetched_at", F.coalesce("matches", none).alias("matches"), F.col("matches").isNotNull().alias("blocked")
    )
