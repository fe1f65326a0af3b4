"""Approximate nearest neighbours by cosine, with balanced posting lists.

A bounded sample of vectors is split again and again at the median, which gives
clusters of equal size.  Every vector goes to the posting list of its nearest
cluster; one near a boundary also goes to the other clusters that are almost as
near.  Clusters are found by walking an in-memory graph that links each centroid
with its nearest ones.  A query reads the lists whose centroid is at most
``search_ratio`` times as far as the nearest one, and compares itself exactly with
the vectors there.

Equal vectors are indexed once, with as many of their smallest ids as a query can
return, so a vector that makes up much of the table costs no more than any other.
Long lists and frequent probes are cut into blocks that are searched apart.

Defined results for unusual rows: vectors that are null, zero, of another length
than most, or hold a null or non-finite component take no part; ties go to the
smaller id; with fewer candidates than wanted all are returned; an empty table
gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.stored import stored


@dataclass(frozen=True)
class Settings:
    """Index and search settings.

    ``sample_rows`` bounds the vectors that clusters are fitted on, ``list_size``
    is the wanted length of a posting list, ``copy_ratio`` and ``copies`` say which
    further lists a boundary vector joins, ``block_rows`` bounds what one search
    step holds."""

    sample_rows: int = 20_000
    list_size: int = 200
    least_members: int = 8
    links: int = 16
    copy_ratio: float = 1.05
    copies: int = 4
    search_ratio: float = 1.12
    block_rows: int = 4096


class CentroidGraph:
    """Cluster centroids, each linked with its nearest ones."""

    def __init__(self, centroids: np.ndarray, links: int):
        self.centroids = centroids
        near = []
        for block in np.array_split(centroids, len(centroids) // 1024 + 1):
            distance = (block**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * block @ centroids.T
            near.append(np.argsort(distance, axis=1)[:, 1 : links + 1])
        linked = [set(row.tolist()) for row in np.concatenate(near)]
        for place, row in enumerate(np.concatenate(near)):
            for other in row:
                linked[other].add(place)
        # A ring through all centroids keeps the graph in one piece.
        for place in range(len(linked)):
            linked[place] |= {(place + 1) % len(linked), (place - 1) % len(linked)} - {place}
        self.linked = [np.array(sorted(row), np.int64) for row in linked]
        self.entries = np.unique(np.linspace(0, len(centroids) - 1, 16).astype(np.int64))

    def within(self, vector: np.ndarray, ratio: float, width: int = 8) -> list[tuple[float, int]]:
        """Distance and number of the clusters at most ``ratio`` times as far as
        the nearest, nearest first."""
        seen = np.zeros(len(self.centroids), bool)
        seen[self.entries] = True
        found: list[tuple[float, int]] = []
        open_ones = list(zip(self.distances(vector, self.entries), self.entries.tolist()))
        heapq.heapify(open_ones)
        nearest: list[float] = []
        while open_ones:
            distance, place = heapq.heappop(open_ones)
            if len(nearest) >= width and distance > max(-nearest[0], ratio * found[0][0]):
                break
            heapq.heappush(nearest, -distance)
            if len(nearest) > width:
                heapq.heappop(nearest)
            found.append((distance, place))
            found[0], found[-1] = min(found[0], found[-1]), max(found[0], found[-1])
            new = self.linked[place][~seen[self.linked[place]]]
            seen[new] = True
            for item in zip(self.distances(vector, new), new.tolist()):
                heapq.heappush(open_ones, item)
        limit = ratio * found[0][0]
        return sorted(item for item in found if item[0] <= limit)

    def distances(self, vector: np.ndarray, places: np.ndarray) -> list[float]:
        return np.sqrt(((self.centroids[places] - vector) ** 2).sum(1)).tolist()


def balanced_centroids(sample: np.ndarray, clusters: int) -> np.ndarray:
    """Centroids of about ``clusters`` equally large groups, by halving the
    largest groups along the line between their two means."""
    random = np.random.default_rng(0)
    groups = [sample]
    while len(groups) < clusters:
        halves = []
        for group in groups:
            a, b = group[random.choice(len(group), 2, replace=False)]
            for _ in range(6):
                side = group @ (a - b)
                order = np.argsort(side, kind="stable")
                low, high = group[order[: len(group) // 2]], group[order[len(group) // 2 :]]
                a, b = high.mean(0), low.mean(0)
            halves += [low, high]
        groups = halves
    return np.array([group.mean(0) for group in groups])


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can be compared."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("id is not null and vector is not null").where(finite & F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == F.lit(length))


def fit(distinct: DataFrame, settings: Settings) -> CentroidGraph | None:
    """Clusters of a bounded sample: the vectors with the smallest hashes."""
    count = distinct.count()
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(settings.sample_rows).toArrow()["vector"]
    if not len(sample):
        return None
    clusters = max(1, min(count // settings.list_size, len(sample) // settings.least_members))
    return CentroidGraph(balanced_centroids(unit(as_matrix(sample.combine_chunks())), clusters), settings.links)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, settings: Settings = Settings()) -> DataFrame:
    """The ``k`` nearest other rows of each query row: query_id, rank, id, score.

    ``vectors`` has id and vector (array of numbers); ``queries`` has the ids of
    the rows to search for."""
    spark = vectors.sparkSession
    rows = usable(vectors.select("id", "vector"))
    # Equal vectors are one entry, named by its smallest id.
    order = Window.partitionBy("vector").orderBy("id")
    firsts = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    distinct = stored(
        firsts.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("entry", F.col("ids")[0]),
        "vectors",
    )
    asked = rows.join(queries.select("id").distinct(), "id").join(distinct.select("vector", "entry"), "vector").select("id", "entry")
    asked = stored(asked, "vector_queries")
    graph = fit(distinct, settings)
    if graph is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    shared = spark.sparkContext.broadcast(graph)

    def assign(ratio: float, copies: int | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                lists = [[place for _, place in shared.value.within(v, ratio)[:copies]] for v in unit(as_matrix(batch["vector"]))]
                yield batch.append_column("lists", pa.array(lists, pa.list_(pa.int32())))

        return run

    schema = distinct.select("entry", "vector").withColumn("lists", F.array(F.lit(0))).schema
    postings = stored(distinct.select("entry", "vector").mapInArrow(assign(settings.copy_ratio, settings.copies), schema), "postings")
    probing = distinct.select("entry", "vector").join(asked.select("entry").distinct(), "entry")
    probes = stored(probing.mapInArrow(assign(settings.search_ratio, None), schema), "probes")
    postings, probes = (t.select(F.explode("lists").alias("list"), "entry", "vector") for t in (postings, probes))

    # Blocks of each list: as many as keep either side within block_rows.
    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("list").agg((F.count("*") / settings.block_rows).cast("int").alias(name))

    grid = blocks(postings, "posting_blocks").join(blocks(probes, "probe_blocks"), "list")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64("entry"), F.col(own) + 1).cast("int").alias(own)
        return table.join(grid, "list").select("list", "entry", "vector", own_block, F.explode(F.sequence(F.lit(0), F.col(other))).alias(other))

    keys = ["list", "posting_blocks", "probe_blocks"]

    def search(posting: pa.Table, probe: pa.Table) -> pa.Table:
        found = {"query": [], "entry": [], "score": []}
        if posting.num_rows and probe.num_rows:
            stored_vectors, asked_vectors = (as_matrix(t["vector"].combine_chunks()) for t in (posting, probe))
            entries, names = posting["entry"].to_numpy(), probe["entry"].to_numpy()
            lengths = np.sqrt((stored_vectors**2).sum(1))
            unit_vectors = stored_vectors / lengths[:, None]
            for name, vector in zip(names, asked_vectors):
                rough = unit_vectors @ vector
                # All that rounding can't tell from the last of the best; ties go to small ids.
                length = np.sqrt((vector**2).sum())
                last = -np.partition(-rough, min(k, len(rough) - 1))[min(k, len(rough) - 1)]
                best = np.flatnonzero(rough >= last - 1e-12 * length)
                score = (stored_vectors[best] * vector).sum(1) / (lengths[best] * length)
                order = np.lexsort((entries[best], -score))[: k + 1]
                best, score = best[order], score[order]
                found["query"] += [name] * len(best)
                found["entry"] += entries[best].tolist()
                found["score"] += score.tolist()
        return pa.table(found, schema=pa.schema([("query", pa.int64()), ("entry", pa.int64()), ("score", pa.float64())]))

    pairs = (
        dealt(postings, "posting_blocks", "probe_blocks").groupBy(*keys)
        .cogroup(dealt(probes, "probe_blocks", "posting_blocks").groupBy(*keys))
        .applyInArrow(search, "query long, entry long, score double")
        .distinct()
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "entry")
    pairs = pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    pairs = pairs.join(distinct.select("entry", "ids"), "entry").select(F.col("query").alias("entry"), "score", F.explode("ids").alias("id"))
    # Equal queries share an entry: keep its best k + 1 rows, then leave out each query's own.
    best = Window.partitionBy("entry").orderBy(F.desc("score"), "id")
    pairs = pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")
    answers = asked.withColumnRenamed("id", "query_id").join(pairs, "entry").where("query_id != id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
