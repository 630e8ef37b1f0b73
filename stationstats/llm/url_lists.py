"""Dated URL lists applied to captures as they stood when each page was fetched.

Additions to and removals from lists become validity intervals. A capture is
looked up by its host and the domains above it, each alone and with the leading parts of its path;
of the entries found, those count that were valid at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def list_intervals(events: DataFrame) -> DataFrame:
    """``list, pattern, valid_from, valid_to`` from ``events(list, pattern, action, at)``.

    An entry is valid from each ``add`` to the next event of the same list and
    pattern, or without end (null). A ``remove`` at the same moment wins. Patterns
    are hosts, domains, or either with a leading part of a path; case, a leading
    ``www.`` and closing slashes don't matter. Events with a null field are ignored.
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), r"^(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?|/+$", "")
    clean = events.select("list", pattern.alias("pattern"), F.lower("action").alias("action"), "at").dropna().where("pattern <> ''")
    # The greater of the two words at one moment is "remove".
    dated = clean.where("action in ('add', 'remove')").groupBy("list", "pattern", "at").agg(F.max("action").alias("action"))
    following = F.lead("at").over(Window.partitionBy("list", "pattern").orderBy("at"))
    return dated.withColumn("valid_to", following).where("action = 'add'").select(
        "list", "pattern", F.col("at").alias("valid_from"), "valid_to"
    )


def _address(url: Column) -> Column:
    """Host and path in lower case, without scheme, user, port, ``www.``, query and fragment."""
    bare = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?|[?#].*$", "")
    return F.regexp_replace(bare, r"^([^/:]*):\d*|/+$", "$1")


def _lookups(address: Column, shapes: list[tuple[int, int]]) -> Column:
    """The patterns of the given shapes that cover an address.

    A shape is a number of domain labels and a number of path parts. An address
    is covered by its own host and the domains of two labels or more above it,
    each alone and with every leading part of the path.
    """
    host = F.substring_index(address, "/", 1)
    path = F.substr(address, F.char_length(host) + 1)
    labels, parts = F.regexp_count(host, F.lit(r"\.")) + 1, F.regexp_count(path, F.lit("/"))
    found = [
        F.when(
            (labels >= n) & (parts >= depth) & (F.lit(n > 1) | (labels == 1)),
            F.concat(F.substring_index(host, ".", -n), F.substring_index(path, "/", depth + 1) if depth else F.lit("")),
        )
        for n, depth in shapes
    ]
    return F.array_compact(F.array(*found)).cast("array<string>")


def listed_captures(captures: DataFrame, events: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``lists``, the sorted names of the lists that held the page when it was fetched, and ``blocked``.

    Every row and column is kept; input columns of these names are replaced. A
    capture without url or fetch time is on no list. Each distinct address is
    looked up once, however many captures it has, so a busy site costs no more
    than a quiet one.
    """
    captures = captures.drop("lists", "blocked")
    entries = list_intervals(events).groupBy("pattern").agg(F.collect_set(F.struct("list", "valid_from", "valid_to")).alias("entries"))
    labels = F.regexp_count(F.substring_index("pattern", "/", 1), F.lit(r"\.")) + 1
    # A pattern with many labels or parts is long itself, so there are few shapes however long the lists are.
    shapes = sorted(map(tuple, entries.select(labels, F.regexp_count("pattern", F.lit("/"))).distinct().collect()))
    rows = captures.select(F.struct(*(F.col(f"`{c}`") for c in captures.columns)).alias("row"), _address(F.col(url_col)).alias("address"))
    known = rows.select("address").where("address <> ''").distinct()
    found = (
        known.select("address", F.explode(_lookups(F.col("address"), shapes)).alias("pattern"))
        .join(entries, "pattern")
        .groupBy("address")
        .agg(F.flatten(F.collect_list("entries")).alias("entries"))
    )
    at = F.col("row")[time_col]
    valid = F.filter("entries", lambda e: (e["valid_from"] <= at) & (e["valid_to"].isNull() | (at < e["valid_to"])))
    names = F.array_sort(F.array_distinct(F.transform(valid, lambda e: e["list"])))
    lists = F.coalesce(names, F.array().cast("array<string>")).alias("lists")
    return rows.join(found, "address", "left").select("row.*", lists).withColumn("blocked", F.size("lists") > 0)
