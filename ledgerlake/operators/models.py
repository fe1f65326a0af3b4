"""Learned and statistical reports over the sales lines.

* Category prediction: a multinomial naive Bayes model (Spark MLlib) over
  word and character n-gram counts of item descriptions fills the category
  of items held out from training.
* Store segments: k-means (MLlib) over each store's category revenue shares
  and size.
* Regional forecast: a least-squares monthly trend per region from Spark's
  ``regr_slope`` and ``regr_intercept`` aggregates.
* Amount anomalies: a line whose unit price is far from its item's median
  unit price, measured in robust deviations (median absolute deviation).

Training and scoring run as distributed Spark jobs; no table passes through
the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.casts import cents
from ledgerlake.functions.period import period_end
from ledgerlake.operators.transforms import BROADCAST_LOOKUP_ROWS
from ledgerlake.plans.storage import materialize, stored

# Items whose number ends in one of these digits are held out for testing.
HELD_OUT_LAST_DIGITS = ("0", "5")


def most_frequent(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per key, the most frequent non-null value; ties go to the smallest by
    code point.  Counting is a partial aggregation per (key, value)."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value))).alias("_b"))
    return best.select(key, F.col("_b")[value].alias(alias))


def item_examples(raw: DataFrame) -> DataFrame:
    """One row per item: its most frequent cleaned category label and its
    most frequent description."""
    items = raw.filter(F.col("itemno").isNotNull())
    labelled = items.select("itemno", F.upper(F.trim("category_name")).alias("_label"), "im_desc")
    labels = most_frequent(labelled, "itemno", "_label", "label")
    descriptions = most_frequent(labelled, "itemno", "im_desc", "description")
    keys = items.select("itemno").distinct()
    return keys.join(labels, "itemno", "left").join(descriptions, "itemno", "left")


def is_held_out(itemno_col: str = "itemno"):
    return F.substring(F.col(itemno_col), -1, 1).isin(*HELD_OUT_LAST_DIGITS)


# Columns that words, and character trigrams, are hashed to.  The model holds one
# number per label and column, so this also bounds its size.
FEATURES = 1 << 13


def category_model() -> Pipeline:
    """Description text to category label: words and character trigrams,
    counted, then multinomial naive Bayes."""
    words = RegexTokenizer(inputCol="description", outputCol="_words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True)
    chars = RegexTokenizer(inputCol="description", outputCol="_chars", pattern="", toLowercase=True, minTokenLength=1)
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    word_counts = HashingTF(inputCol="_words", outputCol="_wv", numFeatures=FEATURES)
    gram_counts = HashingTF(inputCol="_trigrams", outputCol="_gv", numFeatures=FEATURES)
    features = VectorAssembler(inputCols=["_wv", "_gv"], outputCol="features")
    bayes = NaiveBayes(featuresCol="features", labelCol="_y", predictionCol="_pred", smoothing=0.5)
    return Pipeline(stages=[words, chars, trigrams, word_counts, gram_counts, features, bayes])


def predict_categories(raw: DataFrame) -> DataFrame:
    """Train on items not held out, predict the category of every held-out
    item that has a description.  Predictions are always training labels."""
    examples = item_examples(raw).filter(F.col("description").isNotNull())
    train = examples.filter(~is_held_out() & F.col("label").isNotNull())
    test = examples.filter(is_held_out())
    # Labels are numbered apart from the model, which then scores items of any label.
    indexer = StringIndexer(inputCol="label", outputCol="_y").fit(train)
    model = category_model().fit(indexer.transform(train))
    decode = IndexToString(inputCol="_pred", outputCol="predicted_category", labels=indexer.labels)
    scored = decode.transform(model.transform(test))
    return scored.select("itemno", "predicted_category")


def store_features(gold: DataFrame) -> DataFrame:
    """Per store: revenue share of each category (one ``share_<n>`` column
    per category, numbered in name order), log revenue and line count.

    Categories are numbered before pivoting, so names that differ only in
    case stay separate columns."""
    clean = gold.filter(~F.isnan("sale_dollars"))
    per = clean.groupBy("store", "category_name").agg(F.try_sum(cents("sale_dollars")).alias("_c"))
    names = per.select("category_name").distinct()
    numbered = names.withColumn("_ci", F.row_number().over(Window.orderBy("category_name")) - 1)
    n_categories = numbered.count()
    if n_categories <= BROADCAST_LOOKUP_ROWS:
        numbered = F.broadcast(numbered)
    indexed = per.join(numbered, per["category_name"].eqNullSafe(numbered["category_name"]))
    wide = (
        indexed.groupBy("store")
        .pivot("_ci", list(range(n_categories)))
        .agg(F.first("_c"))
        .na.fill(0)
    )
    totals = clean.groupBy("store").agg(
        F.try_sum(cents("sale_dollars")).alias("_total"), F.count(F.lit(1)).alias("lines")
    )
    shares = [(F.col(f"`{i}`").cast("double") / F.col("_total")).alias(f"share_{i}") for i in range(n_categories)]
    return wide.join(totals, "store").select(
        "store", "lines", (F.col("_total") / 100.0).alias("revenue"),
        F.log1p(F.col("_total") / 100.0).alias("log_revenue"), *shares,
    )


# Weight of store size against category mix in the segment distance: one
# standard deviation of log revenue counts as much as moving half of a
# store's revenue from one category to another.
SIZE_WEIGHT = 0.5


def segment_features(gold: DataFrame, size_weight: float = SIZE_WEIGHT) -> DataFrame:
    """The vectors stores are clustered on: category revenue shares as they
    are (fractions that add up to one, so every category counts alike
    without rescaling rare ones into outliers) and log revenue standardized
    across stores and weighted by ``size_weight``."""
    features = materialize(store_features(gold))
    share_cols = [c for c in features.columns if c.startswith("share_")]
    mean = features.agg(F.avg("log_revenue")).scalar()
    spread = features.agg(F.stddev("log_revenue")).scalar()
    size = F.coalesce((F.col("log_revenue") - mean) / F.nullif(spread, F.lit(0.0)), F.lit(0.0)) * size_weight
    sized = features.withColumn("size", size)
    return VectorAssembler(inputCols=share_cols + ["size"], outputCol="features").transform(sized)


def segment_stores(gold: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Stores grouped into ``k`` segments by category mix and size (k-means
    over :func:`segment_features`).

    The set of categories is one row per category name, small by nature;
    it names the feature columns."""
    vectors = segment_features(gold)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(vectors)
    return model.transform(vectors).select(
        "store", F.col("segment").cast("int").alias("segment"), "lines", "revenue"
    )


def forecast_next_month(
    monthly: DataFrame, as_of: dt.date
) -> DataFrame:
    """Next month's revenue per region from a least-squares trend over all
    whole months before ``as_of``'s month.

    ``monthly`` has Region, year, month and revenue.  The target is the
    month of ``as_of``, the first month after the reporting period."""
    end = period_end(as_of)
    end_idx = end.year * 12 + end.month - 1
    idx = F.col("year") * 12 + F.col("month") - 1
    recent = monthly.withColumn("_idx", idx).filter(F.col("_idx") <= end_idx)
    fit = recent.groupBy("Region").agg(
        F.regr_slope("revenue", "_idx").alias("_slope"),
        F.regr_intercept("revenue", "_idx").alias("_icpt"),
        F.avg("revenue").alias("_mean"),
        F.count(F.lit(1)).alias("history_months"),
        F.max(F.struct("_idx", "revenue")).alias("_last"),
    )
    target = end_idx + 1
    trend = F.col("_icpt") + F.col("_slope") * F.lit(target)
    forecast = F.greatest(F.coalesce(trend, F.col("_mean")), F.lit(0.0))
    return fit.select(
        "Region",
        F.lit(target // 12).alias("year"),
        F.lit(target % 12 + 1).alias("month"),
        F.round(forecast, 2).alias("forecast_revenue"),
        F.col("_last.revenue").alias("last_revenue"),
        "history_months",
    )


# Robust deviations beyond which a line's unit price or bottle count is unusual.
ANOMALY_THRESHOLD = 6.0

# Fewest lines of an item in a store that show what the store usually buys of it.
USUAL_LINES = 5


def usual(lines: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """Per key, the median of each value, the median distance from it and the
    number of lines, as ``<name>``, ``<name>_spread`` and ``_lines``.

    ``values`` gives the column for each name.  Medians come from percentile sketches,
    which are partial aggregates, so an item on a third of all lines is summarised
    inside each task first."""
    centre = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.percentile_approx(value, 0.5, 10_000).alias(name) for name, value in values.items()],
    )
    spread = lines.join(centre, keys).groupBy(*keys).agg(*[
        F.percentile_approx(F.abs(F.col(value) - F.col(name)), 0.5, 10_000).alias(f"{name}_spread")
        for name, value in values.items()
    ])
    return centre.join(spread, keys)


def amount_anomalies(lines: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Lines whose unit price is far from the item's usual one, or whose bottle
    count is far from what the store usually buys of the item.

    Bottle counts are compared as logarithms, so that half and double are equally
    far.  A store with fewer than ``USUAL_LINES`` lines of an item is compared with
    all stores.  ``item_lines`` tells how many lines the usual price rests on."""
    # Stored, since every median and the comparison read the typed lines again.
    priced = stored(lines.filter(~F.isnan("sale_dollars")).select(
        "invoice_line_no", "sale_date", "store", "itemno", "sale_bottles", "sale_dollars",
        (F.col("sale_dollars") / F.col("sale_bottles")).alias("unit_price"), F.log("sale_bottles").alias("_size"),
    ))
    items = stored(usual(priced, ["itemno"], {"_price": "unit_price", "_all": "_size"}).withColumnRenamed("_lines", "_price_lines"))
    stores = usual(priced, ["store", "itemno"], {"_own": "_size"}).withColumnRenamed("_lines", "_own_lines")
    known = F.col("_own_lines") >= USUAL_LINES
    size = F.when(known, F.col("_own")).otherwise(F.col("_all"))
    size_spread = F.when(known, F.col("_own_spread")).otherwise(F.col("_all_spread"))
    price_floor = F.greatest(F.col("_price") * 0.01, F.lit(0.01))
    scored = priced.join(items, "itemno").join(stores, ["store", "itemno"]).select(
        "invoice_line_no", "sale_date", "store", "itemno", "sale_bottles", "sale_dollars", "unit_price",
        F.col("_price").alias("median_unit_price"),
        F.exp(size).alias("usual_bottles"),
        (F.col("_price") * F.col("sale_bottles")).alias("expected_dollars"),
        ((F.col("unit_price") - F.col("_price")) / F.greatest(F.col("_price_spread") * 1.4826, price_floor)).alias("robust_z"),
        # Differences below a quarter of the usual count are ordinary.
        ((F.col("_size") - size) / F.greatest(size_spread * 1.4826, F.lit(0.25))).alias("bottles_z"),
        F.col("_price_lines").alias("item_lines"),
    )
    return scored.filter((F.abs("robust_z") > threshold) | (F.abs("bottles_z") > threshold))
