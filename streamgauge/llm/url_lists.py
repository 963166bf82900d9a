"""URL lists that change over time: each capture is judged by the entries in force when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.config import cut_lineage


def plain_address(url: Column) -> Column:
    """Host and path of a URL or list entry in lower case, without scheme, user, port, query, fragment and
    closing slashes. A leading ``www.`` goes too, if a dot remains: ``www.com`` is a host of its own."""
    parts = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^?#]*)", 1)
    host = F.regexp_replace(F.regexp_extract(parts, "^[^/]*", 0), r"^www\.(?=[^.]+\.[^.])|\.?(:[0-9]*)?$", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(F.regexp_extract(parts, "/.*$", 0), "/+", "/"), "/$", ""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(list, entry, valid_from, valid_to)`` from dated changes ``(list, entry, action, changed_at)``.

    ``add`` puts an entry on a list and ``remove`` takes it off; ``valid_to`` is excluded, and null while
    the entry stays. Adding what is on the list or removing what is not changes nothing. Of changes at
    the same time a removal counts last. Entries are compared by ``plain_address``. Rows with a null or
    another action are left out.
    """
    rows = (changes.where("action in ('add', 'remove') and list is not null and changed_at is not null")
            .select("list", plain_address(F.col("entry")).alias("entry"), "action", "changed_at").where("entry != ''").distinct())
    of_entry = Window.partitionBy("list", "entry")
    at_once = rows.groupBy("list", "entry", "changed_at").agg(F.max("action").alias("action"))  # remove > add
    by_time = of_entry.orderBy("changed_at")
    turned = at_once.withColumn("before", F.lag("action", 1, "remove").over(by_time)).where("action != before")
    return (turned.withColumn("valid_to", F.lead("changed_at").over(by_time)).where("action = 'add'")
            .select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def covering_entries(url: Column) -> Column:
    """All entries that would cover a URL: its host and each parent domain, and the host with each
    leading part of the path. Null without a host. Port, user, query and fragment do not count."""
    address = plain_address(url)
    host = F.regexp_extract(address, "^[^/]*", 0)
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(F.regexp_extract(address, "/(.*)$", 1), "/"), lambda s: s != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, i + 1), "/")))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(domains, paths)))


def listed_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Every capture with ``listed_by``: the entries in force at its time that cover its URL, as a sorted
    array of ``(list, entry)``, and ``allowed``: there is none.

    Equal URLs fetched at the same time are judged once. Entries and captures meet by an equi-join on the
    entry; the entries' intervals are written first, as Spark only splits the captures of a hot host when the
    other side of the join is not computed on the same key. A null URL or time, or a URL
    without a host, is covered by nothing. Repeated captures and other columns stay; columns named
    ``listed_by`` or ``allowed`` are replaced.
    """
    captures = captures.drop("listed_by", "allowed")
    seen = captures.select(F.col(url_col).alias("_url"), F.col(time_col).alias("_at")).dropna().distinct()
    asked = seen.select("_url", "_at", F.explode(covering_entries(F.col("_url"))).alias("entry"))
    in_force = (F.col("valid_from") <= F.col("_at")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    judged = (asked.join(cut_lineage(validity_intervals(changes)), "entry").where(in_force)
              .groupBy("_url", "_at").agg(F.sort_array(F.collect_set(F.struct("list", "entry"))).alias("listed_by")))
    same = (captures[url_col] == judged["_url"]) & (captures[time_col] == judged["_at"])
    nothing = F.array().cast("array<struct<list:string,entry:string>>")
    return (captures.alias("captures").join(judged, same, "left").select("captures.*", "listed_by").withColumn("listed_by", F.coalesce("listed_by", nothing))
            .withColumn("allowed", F.size("listed_by") == 0))
