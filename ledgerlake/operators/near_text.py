"""Match texts that differ by at most one letter.

Two texts are within one edit (a letter put in, left out or replaced) only if they, or
what stays after leaving one letter out of either or both, are equal somewhere.  So every
text is listed under the hashes of itself and of all its shortened forms; texts that
share a hash are candidates, and their distance is then checked.  The join is an ordinary
equi-join, whose size follows the number of similar texts, not of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.quality import normal_form
from ledgerlake.plans.storage import materialize

# Any run of white space, no-break spaces included.
INNER_SPACE = r"(?U)\s+"


def shortened_forms(text: Column) -> Column:
    """Hashes of a text and of the text without each of its letters."""
    size = F.char_length(text)
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, size))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def within_one_edit(left: DataFrame, right: DataFrame, on: list[str], wanted: str = "true") -> DataFrame:
    """Pairs of rows whose ``text`` is at most one edit apart and whose ``on`` columns
    are equal, with the number of ``edits``.  Other columns must not share names;
    ``wanted`` is an SQL condition on them that leaves out pairs early.

    Both tables are stored first, or each form would work the text out again."""
    left, right = materialize(left), materialize(right)
    a = left.withColumn("_form", F.explode(shortened_forms(F.col("text")))).withColumnRenamed("text", "_a")
    b = right.withColumn("_form", F.explode(shortened_forms(F.col("text")))).withColumnRenamed("text", "_b")
    # Similar texts share many forms, but are compared once.
    met = a.join(b, ["_form", *on]).where(wanted).drop("_form").distinct()
    return met.withColumn("edits", F.levenshtein("_a", "_b", 1)).where("edits >= 0").drop("_a", "_b")


def misspelt_counties(silver: DataFrame, regions: DataFrame) -> DataFrame:
    """Counties of sales that the lookup lacks, with their lines and the one lookup
    county that is a single letter away; null if there is none or several.

    Case and outer white space don't matter."""
    per_county = silver.groupBy("county").agg(F.count("*").alias("lines")).withColumn("text", normal_form("county"))
    known = regions.select(normal_form("County").alias("text")).distinct()
    unknown = per_county.join(known, "text", "left_anti")
    near = within_one_edit(unknown.select("text", F.col("text").alias("meant_by")).distinct(), known.withColumn("matched_county", F.col("text")), [])
    one = near.groupBy(F.col("meant_by").alias("text")).agg(F.min("matched_county").alias("matched_county"), F.count("*").alias("n")).where("n = 1")
    return unknown.join(one, "text", "left").select("county", "lines", "matched_county")


def catalog_doubles(items: DataFrame) -> DataFrame:
    """Pairs of item numbers of one size whose descriptions are equal or one letter
    apart.  ``items`` has itemno, description and size, one row for each item."""
    text = F.upper(F.btrim(F.regexp_replace("description", INNER_SPACE, " ")))
    named = items.withColumn("text", text).where("size is not null and text != ''")
    a, b = (named.select("size", "text", F.col("itemno").alias(f"item_{x}"), F.col("description").alias(f"description_{x}")) for x in "ab")
    pairs = within_one_edit(a, b, ["size"], "item_a < item_b")
    return pairs.select("item_a", "item_b", F.col("edits").cast("int").alias("edits"), "description_a", "description_b")
