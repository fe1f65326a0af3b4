"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A source whose target is r times
its size takes each of its documents floor(r) times for certain; the fraction
left over is the documents' inclusion probability for one more copy.  For that
copy the documents are ranked by random odds divided by inclusion odds, and
taken in this order as long as the source's words stay within its target.  One
closing document, the one whose size comes nearest to the words still missing,
then brings the source close to its target even if its documents are few and long.

Only sizes and per-source totals are shuffled.  The rank at which a source's
sample ends is found from sums per rank bin and an exact running sum inside one
bin, so a source that holds most documents never gathers in one task.

Defined results for unusual rows: a null text has size 0 and takes 0 words; a
null source is a source of its own, the last one; rows without an id are drawn by
their text; rows that still share a draw are numbered where the sample ends, so only
as many of them are taken as the target asks for; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.stored import stored

BINS = 4096
BROADCAST_SOURCES = 100_000
SOME_ROWS = "fraction > 0 and size > 0 and (rank = edge_rank or rank = closing_rank)"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    """Tells rows without an id apart."""
    return F.xxhash64(text)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Words wanted of each source: all words shared by weight, no source above
    ``max_repeats`` times its size, what it can't take reshared by weight.

    ``sizes`` has source and size.  Weights go to the sources in code-point
    order, null last, and repeat.  The windows run over one row per source."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    totals = totals.withColumn("weight", F.get(listed, F.pmod(place, F.lit(len(weights)))))
    # A source is full at the level full_at; filling sources in that order
    # gives the level that all sources which aren't full share.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        totals.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", (
            F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
        ) / F.sum("weight").over(after))
        .withColumn("level", F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "level"))).over(everything)["level"])
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")))
        .select("source", "source_size", "target")
    )


def with_rank(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Attach each document's source plan and its Pareto rank for one more copy."""
    few = plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    plan = plan.withColumnRenamed("source", "_source")
    joined = docs.join(F.broadcast(plan) if few else plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    key = F.when(F.col("id").isNull(), F.col("key"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size", key), 11) + F.lit(0.5)) / F.lit(2.0**53)
    odds = draw / (1 - draw) * (1 - F.col("fraction")) / F.col("fraction")
    # odds/(1+odds) keeps the order and lies between 0 and 1; without a
    # fraction nothing more is taken and every rank is last.
    return joined.withColumn("rank", F.when(F.col("fraction") > 0, 1 - 1 / (1 + odds)).otherwise(F.lit(1.0)))


def sampling_plan(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3, seed: int = 17) -> DataFrame:
    """One row per source: its target, certain copies, the last rank of which all
    rows get one more copy, and the ranks of which some do: edge_rows rows of
    edge_rank and one of closing_rank.  ``sizes`` has id, key, source and size."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = stored(
        source_targets(sizes, weights, max_repeats)
        .withColumn("copies", F.floor(ratio + F.lit(1e-12)))
        .withColumn("fraction", F.greatest(ratio - F.col("copies"), F.lit(0.0)))
        .withColumn("rest", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0))),
        "mix_targets",
    )
    ranked = (
        with_rank(sizes, plan, seed).where("fraction > 0 and size > 0")
        .withColumn("bin", F.floor(F.col("rank") * BINS))
    )
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    last_bin = (
        bins.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .where("before < rest and rest <= before + words")
        .select(F.col("source").alias("_source"), F.col("bin").alias("_bin"), "before")
    )
    inside = ranked.join(last_bin, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bin") == F.col("_bin")))
    running = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("through", F.col("before") + F.sum("size").over(running))
    within = (
        inside.where("through <= rest")
        .groupBy("source").agg(F.max("rank").alias("last_rank"), F.max("through").alias("before"))
    )
    # Rows that share the next rank may fit in part.
    edge = (
        inside.where("through > rest").groupBy(F.col("source").alias("_source"))
        .agg(F.min(F.struct("rank", "size")).alias("edge"))
    )
    cuts = (
        last_bin.select(F.col("_source").alias("source"), (F.col("_bin") / BINS).alias("last_rank"), "before")
        .unionByName(within)
        .groupBy("source").agg(F.max("before").alias("before"), F.max("last_rank").alias("last_rank"))
    )
    plan = stored(
        plan.join(cuts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
        .drop("_source").withColumn("last_rank", F.coalesce("last_rank", F.lit(-1.0)))
        .join(edge, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
        .withColumn("edge_rank", F.coalesce("edge.rank", F.lit(-1.0)))
        .withColumn("edge_rows", F.coalesce(F.floor((F.col("rest") - F.col("before")) / F.col("edge.size")), F.lit(0)))
        .withColumn("before", F.col("before") + F.col("edge_rows") * F.coalesce("edge.size", F.lit(0))).drop("edge"),
        "mix_cuts",
    )
    gap = F.col("rest") - F.col("before")
    closing = (
        with_rank(sizes, plan, seed).where("fraction > 0 and size > 0 and rank > last_rank")
        .where(F.abs(gap - F.col("size")) < gap)
        .groupBy(F.col("source").alias("_source"))
        .agg(F.min(F.struct(F.abs(gap - F.col("size")), "rank"))["rank"].alias("closing_rank"))
    )
    plan = plan.join(closing, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "before", "rest")
    plan = stored(plan.withColumn("closing_rank", F.coalesce("closing_rank", F.lit(-1.0))), "mix_ends")
    tied = (
        with_rank(sizes, plan, seed).where(SOME_ROWS).groupBy("source", "rank").count().where("count > 1")
        .select(F.col("source").alias("_source"), F.lit(True).alias("tied")).distinct()
    )
    plan = plan.join(tied, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    return stored(plan.withColumn("tied", F.coalesce("tied", F.lit(False))), "mix_plan")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.  ``docs`` has id, key, source and
    size; its other columns stay."""
    ranked = with_rank(docs, plan, seed).withColumn("place", F.lit(1))
    if plan.where("tied").limit(1).count():
        # Only the rows that share a rank at the end of a sample are numbered.
        numbered = F.col("tied") & F.expr(SOME_ROWS)
        order = Window.partitionBy("source", "rank").orderBy("key")
        ranked = ranked.where(~numbered).unionByName(ranked.where(numbered).withColumn("place", F.row_number().over(order)))
    some = F.when(F.col("rank") == F.col("edge_rank"), F.col("edge_rows")).otherwise(0) + (F.col("rank") == F.col("closing_rank")).cast("long")
    more = (F.col("fraction") > 0) & ((F.col("rank") <= F.col("last_rank")) | (F.col("place") <= some))
    return ranked.withColumn("copies", (F.col("copies") + more.cast("long")).cast("int"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3, seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, text, source and any other columns, all unchanged) with
    every row as often as the mix takes it."""
    keyed = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"),
        text_key(F.col("text")).alias("key"),
    )
    plan = sampling_plan(stored(keyed.select("id", "key", "source", "size"), "mix_sizes"), weights, max_repeats, seed)
    return with_copies(keyed, plan, seed).select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
