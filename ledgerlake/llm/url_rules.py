"""Judge URLs by host and path rules with a sort-merge range join.

A rule names a host and a path prefix; it fits the host and all its subdomains.
Hosts are reversed label by label (``www.example.org`` gives ``org.example.www``),
so a host and its subdomains lie side by side, and within a rule's host all URLs
that it fits form one interval of sorted paths.  URLs and rules are sorted
together; a sweep carries along the rules that are open at each point, which nest
inside one another, and the innermost one that still covers a URL fits it.  Of the
rules that fit under several host suffixes, the longest decides, host and path taken
together; of equally long ones, that with the longest path.

Each different pair of host and path is judged once, under every host suffix that
has rules.  A suffix with many URLs is dealt over several sweeps, each with all
rules of that suffix, so no host gathers in one task; rules of other suffixes are
not repeated.

Defined results for unusual rows: a null URL, or one without ``://``, has an empty
host and path and no rule; repeated rows are all returned; an empty rule table
leaves every URL to the default verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.stored import stored

ALLOW, BLOCK = "allow", "block"
ROWS_PER_SWEEP = 500_000


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """Host labels from last to first, so that a domain precedes its subdomains."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def host_suffixes(key: Column) -> Column:
    """A reversed host and all domains above it."""
    labels = F.split(key, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))


def nested_rules(rules: DataFrame) -> DataFrame:
    """Each rule with the rules that are open where its interval begins: itself
    and all rules of the same host whose path is a prefix of its own, outermost
    first.  ``rules`` has host, path and verdict."""
    rules = (
        rules.groupBy(reversed_host("host").alias("site"), F.col("path"))
        .agg(F.min(F.struct("verdict", "host")).alias("own"))
        .select("site", "path", F.struct(
            F.length(F.concat("own.host", "path")).alias("length"), F.col("path").alias("prefix"),
            F.concat("own.host", "path").alias("rule"), F.col("own.verdict").alias("verdict"),
        ).alias("open"))
    )
    prefixes = rules.select("site", "path", F.explode(
        F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.left(F.col("path"), n.cast("int")))
    ).alias("prefix"))
    outer = rules.select("site", F.col("path").alias("prefix"), "open")
    return prefixes.join(outer, ["site", "prefix"]).groupBy("site", "path").agg(F.sort_array(F.collect_list("open")).alias("open"))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = ALLOW, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``urls``."""
    urls = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rules = nested_rules(rules)
    sites = rules.select("site").distinct()
    # A URL without a path meets no rule, since every rule's path begins with /.
    different = urls.select("host", "path").where("host != '' and path != ''").distinct()
    keys = different.withColumn("site", F.explode(host_suffixes(reversed_host(F.col("host"))))).join(sites, "site", "left_semi")

    # Sites with more than one sweep are few: each has over ROWS_PER_SWEEP URLs.
    busy = stored(
        keys.groupBy("site").count().where(F.col("count") > ROWS_PER_SWEEP)
        .select("site", F.ceil(F.col("count") / ROWS_PER_SWEEP).alias("sweeps")), "busy_sites",
    )
    sweeps = F.coalesce("sweeps", F.lit(1))
    keys = keys.join(F.broadcast(busy), "site", "left").withColumn("sweep", F.pmod(F.xxhash64("host", "path"), sweeps)).drop("sweeps")
    starts = (
        rules.join(F.broadcast(busy), "site", "left").withColumn("sweep", F.explode(F.sequence(F.lit(0).cast("long"), sweeps - 1)))
        .drop("sweeps").withColumn("host", F.lit(None).cast("string"))
    )

    # Rules come before the URLs that begin where they do.
    sweep = Window.partitionBy("site", "sweep").orderBy("path", F.col("host").asc_nulls_first())
    swept = keys.withColumn("open", F.lit(None).cast(rules.schema["open"].dataType)).unionByName(starts)
    swept = swept.withColumn("open", F.last("open", ignorenulls=True).over(sweep)).where("host is not null")
    covering = F.filter("open", lambda rule: F.startswith(F.col("path"), rule["prefix"]))
    judged = (
        swept.withColumn("fits", F.try_element_at(covering, F.lit(-1))).where("fits is not null")
        .groupBy("host", "path").agg(F.max("fits").alias("fits"))
    )
    return (
        urls.join(judged, ["host", "path"], "left")
        .withColumn("rule", F.col("fits.rule"))
        .withColumn("verdict", F.coalesce("fits.verdict", F.lit(default)))
        .drop("fits")
    )
