"""URL filters from dated lists, as a temporal join.

Lists change: an entry is added one day and removed another.  Its dated changes
become validity intervals, and every capture is judged by the entries that were
active when it was fetched, so a later change never alters the past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
PATH = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)"


def url_host(url: Column) -> Column:
    """Lower-case host without port and trailing dot; an empty string if the URL has none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.+$", "")


def entries_for(url: Column) -> Column:
    """All entries that could match a URL: its host and parent domains, and the host with each leading part of the path."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(url, PATH, 1), "/"), lambda x: x != "")
    numbers = F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps))).otherwise(F.array().cast("array<int>"))
    paths = F.transform(numbers, lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, paths)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Columns list, entry, valid_from and valid_to (exclusive; null while still valid).

    ``changes`` has list, entry, changed_at and active: true when the entry is
    added, false when it is removed.  Adding an active entry again changes nothing.  If
    it is added and removed at the same time, it is removed.  Rows with a null are
    left out.  An entry is written like ``example.org`` or ``example.org/path``.
    """
    entry = F.regexp_replace(F.trim("entry"), "/+$", "")
    host, path = F.lower(F.substring_index(entry, "/", 1)), F.regexp_extract(entry, "/.*", 0)
    known = changes.select("list", F.concat(host, path).alias("entry"), "changed_at", "active").dropna()
    moments = known.groupBy("list", "entry", "changed_at").agg(F.min("active").alias("active"))
    history = Window.partitionBy("list", "entry").orderBy("changed_at")
    turns = moments.withColumn("before", F.coalesce(F.lag("active").over(history), F.lit(False))).where("active != before")
    spans = turns.withColumn("valid_to", F.lead("changed_at").over(history)).where("active")
    return spans.select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every capture with the lists that had an entry for it when it was fetched.

    ``captures`` has page_id, url and fetched_at.  Adds host, lists (sorted names),
    entries (number of matching entries) and blocked.  An entry without a path covers
    the host and its subdomains; one with a path covers what lies below it on that very
    host.  A capture with a null or unreadable URL, or without a time, matches nothing.
    Repeated captures are answered each, but looked up once.
    """
    asked = captures.select("url", "fetched_at").dropna().distinct()
    keys = asked.select("url", "fetched_at", F.explode(entries_for(F.col("url"))).alias("entry"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    matches = keys.join(validity_intervals(changes), "entry").where(active)
    found = matches.groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list")).alias("lists"), F.count(F.lit(1)).alias("entries"))
    judged = captures.select("page_id", "url", "fetched_at").join(found, ["url", "fetched_at"], "left")
    return judged.select(
        "page_id", "url", "fetched_at", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.col("lists").isNotNull().alias("blocked"),
    )
