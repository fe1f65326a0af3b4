"""Link documents whose sets of word n-grams have a high Jaccard similarity.

Two sets that are similar enough share an n-gram among the first few of each, in
any order that is the same for all sets (about 15 % of a set at a similarity of
0.85).  Sets that share such an n-gram meet in a tile, and of tiles with the same
sets one is kept.  Tiles are banded by set size, and each set brings a bitmap in which
every n-gram flips one bit: bits that differ between two bitmaps can't outnumber the
n-grams that only one set has, so their count bounds the overlap from above.  Pairs
within the bound are verified by intersecting the sorted hashes of both sets.

The order puts n-grams that many documents hold last, so that common passages open
no large tiles.  Equal sets are compared once.  Only whole components are wanted, so a
large tile first gives a forest of its nearest pairs, which joins most copies; then it
gives all pairs within the bound that still lie in different components.  So no link
between two components is lost, and the pairs stay few however many copies there are.

Defined results for unusual rows: null and empty texts, and texts of white space,
have no n-grams and stay alone; a text with fewer words than n is one n-gram; a null
id gets no component and links nothing; repeated rows are all returned; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.graph import connected_components
from ledgerlake.llm.stored import stored
from ledgerlake.llm.words import LOWER, Words, find_words, mix, text_blocks, window_hashes

COMMON_CELLS = 1 << 20
COMMON_FACTOR = 8
COUNT_PARTS = 64
BROADCAST_ROWS = 1_000_000
# Rows of whole tiles that a task compares at once, and the rows of one tile that meet
# in one task; larger tiles are cut.
TILE_ROWS = 50_000
BLOCK_ROWS = 20_000
# In tiles of up to this size all pairs are compared at once.
SMALL_TILE = 8


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the different n-grams of each row."""
    for _, data, offsets in text_blocks(column):
        words = find_words(LOWER[data], offsets)
        hashes, first = window_hashes(words, size)
        rows = words.row[first]
        counts = np.bincount(words.row, minlength=len(offsets) - 1)
        for length in range(1, size):  # short texts are one n-gram as a whole
            few = np.flatnonzero(counts[words.row] == length)
            if len(few):
                whole, first = window_hashes(Words(*(part[few] for part in words)), length)
                hashes = np.concatenate([hashes, mix(whole + np.uint64(length))])
                rows = np.concatenate([rows, words.row[few][first]])
        if len(rows) and (np.diff(rows) < 0).any():
            order = np.argsort(rows, kind="stable")
            hashes, rows = hashes[order], rows[order]
        yield from (np.unique(part) for part in np.split(hashes, np.searchsorted(rows, np.arange(1, len(offsets) - 1))))


def set_name(hashes: np.ndarray) -> int:
    """64-bit name of a set of n-grams."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def bitmap(hashes: np.ndarray) -> bytes:
    """Bitmap in which each n-gram flips one bit, with two to four bits for each.

    The bitmap of half the width is one half combined with the other by XOR."""
    width = max(64, 2 << len(hashes).bit_length())
    bits = np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((bits & 1).astype(np.uint8)).tobytes()


def common_ngrams(docs: DataFrame, size: int) -> np.ndarray:
    """For each cell of the hash range, whether its n-grams occur far more often
    than the average; counted over all documents in a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COMMON_CELLS, np.int64)
        for batch in batches:
            for hashes in shingle_sets(batch["text"], size):
                total[hashes & np.uint64(COMMON_CELLS - 1)] += 1
        parts = [part.tobytes() for part in np.split(total, COUNT_PARTS)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(COUNT_PARTS), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(value.as_buffer(), "<i8") for value in rows["counts"])
        return pa.table({"part": rows["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    # Each thousand tasks are added up first, so that no group grows with their number.
    schema = "part int, counts binary"
    counted = docs.select("text").mapInArrow(count, schema).withColumn("tasks", F.floor(F.spark_partition_id() / 1000))
    rows = counted.groupBy("part", "tasks").applyInArrow(add, schema).groupBy("part").applyInArrow(add, schema).collect()
    counts = np.concatenate([np.frombuffer(row["counts"], "<i8") for row in sorted(rows)] or [np.zeros(COMMON_CELLS)])
    return counts > COMMON_FACTOR * max(1, counts.mean())


def describe_sets(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """id, set (name), n (size), keys (first n-grams) and bitmap."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {"set": [], "n": [], "keys": [], "bitmap": []}
            for hashes in shingle_sets(batch["text"], size):
                n = len(hashes)
                often = shared.value[hashes & np.uint64(COMMON_CELLS - 1)]
                first = np.concatenate([hashes[~often], hashes[often]])[: n + 1 + -percent * n // 100] if n else hashes
                columns["set"].append(set_name(hashes) if n else None)
                columns["n"].append(n)
                columns["keys"].append(first.view(np.int64))
                columns["bitmap"].append(bitmap(hashes))
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(values, t) for values, t in zip(columns.values(), types))], ["id", *columns]
            )

    return docs.select("id", "text").mapInArrow(
        run, "id long, set long, n long, keys array<long>, bitmap binary"
    )


def one_each(sets: DataFrame, *columns: str | Column) -> DataFrame:
    """The document with the smallest id of each different set."""
    first = Window.partitionBy("set").orderBy("id")
    rows = sets.select("set", "id", *columns).where("set is not null and id is not null")
    return rows.withColumn("_place", F.row_number().over(first)).where("_place = 1").drop("_place")


class Band(NamedTuple):
    """Sets of some tiles whose bitmaps have one width: row numbers, sizes, components,
    bitmaps, where each set's tile starts, and whether this is the set's own width."""

    row: np.ndarray
    n: np.ndarray
    component: np.ndarray
    bits: np.ndarray
    start: np.ndarray
    own: np.ndarray

    def within_bound(self, i: np.ndarray | slice, j: np.ndarray | int, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether pairs can be similar enough, and the share of n-grams that differ."""
        differ = np.bitwise_count(self.bits[i] ^ self.bits[j]).sum(1, dtype=np.int64)
        both = self.n[i] + self.n[j]
        near = (100 + percent) * differ <= (100 - percent) * both
        # Two sets of the next band are compared there, with their wider bitmaps.
        return near & (self.own[i] | self.own[j]), differ / both


def size_bands(table: pa.Table) -> Iterator[Band]:
    """The sets of each width, with those of twice the width folded to it: a similar set
    is never more than one band away."""
    key, n, component = (table[c].to_numpy() for c in ("key", "n", "component"))
    maps = table["bitmap"].to_pylist()
    width = np.array([len(value) for value in maps])
    for size in np.unique(width):
        row = np.flatnonzero((width == size) | (width == 2 * size))
        own = width[row] == size
        bits = np.empty((len(row), size // 8), np.uint64)
        bits[own] = np.frombuffer(b"".join([maps[i] for i in row[own]]), np.uint64).reshape(-1, size // 8)
        wide = np.frombuffer(b"".join([maps[i] for i in row[~own]]), np.uint64).reshape(-1, 2, size // 8)
        bits[~own] = wide[:, 0] ^ wide[:, 1]
        first = np.append(True, np.diff(key[row]) != 0)
        start = np.maximum.accumulate(np.where(first, np.arange(len(row)), 0))
        yield Band(row, n[row], component[row], bits, start, own)


def all_pairs(band: Band, active: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within the bound, of different components, of the ``active`` places and
    earlier ones of the same tile."""
    step, block = 0, max(1, (1 << 20) // band.bits.shape[1])
    while len(active):
        # Every set meets the tile's first set, then its second, and so on.
        other = band.start[active] + step
        active, other = active[other < active], other[other < active]
        fits = (band.component[active] != band.component[other]) & (band.n[other] * 100 >= band.n[active] * percent)
        i, j = active[fits], other[fits]
        for at in range(0, len(i), block):
            x, y = i[at : at + block], j[at : at + block]
            near, _ = band.within_bound(x, y, percent)
            yield band.row[x[near]], band.row[y[near]]
        step += 1


def nearest_forest(band: Band, first: int, last: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that join a tile's sets with the least differences, within the bound."""
    tile = slice(first, last)
    left = np.ones(last - first, bool)
    least, source = np.full(last - first, np.inf), np.zeros(last - first, np.int64)
    joined, at = [], 0
    for _ in range(last - first):
        left[at] = False
        near, share = band.within_bound(tile, first + at, percent)
        closer = near & left & (share < least)
        least[closer], source[closer] = share[closer], at
        at = int(np.where(left, least, np.inf).argmin())
        if least[at] < np.inf and left[at]:
            joined.append(at)
        else:
            at = int(left.argmax())
    joined = np.array(joined, np.int64)
    return band.row[first + joined], band.row[first + source[joined]]


def compare_tiles(tiles: DataFrame, percent: int, forest: bool) -> DataFrame:
    """Pairs (a, b) of sets within the overlap bound.

    ``tiles`` has key, n, set, component and bitmap.  With ``forest``, large tiles only
    give their nearest pairs; otherwise all pairs of different components."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        name = table["set"].to_numpy()
        pairs = [(np.empty(0, np.int64),) * 2]
        for band in size_bands(table):
            places = np.arange(len(band.row))
            first = np.flatnonzero(band.start == places)
            size = np.diff(np.append(first, len(places)))
            small = np.repeat(size <= SMALL_TILE, size)
            pairs += all_pairs(band, places[small] if forest else places, percent)
            if forest:
                large = size > SMALL_TILE
                pairs += [nearest_forest(band, a, a + m, percent) for a, m in zip(first[large].tolist(), size[large].tolist())]
        a, b = (name[np.concatenate(side)] for side in zip(*pairs))
        return pa.RecordBatch.from_pydict({"a": pa.array(np.minimum(a, b)), "b": pa.array(np.maximum(a, b))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= TILE_ROWS:
                table = pa.Table.from_batches(held).combine_chunks()
                key = table["key"].to_numpy()
                whole = int(np.searchsorted(key, key[-1]))  # the last tile may go on
                if whole:
                    yield compare(table.slice(0, whole).combine_chunks())
                held = table.slice(whole).to_batches()
        if held:
            yield compare(pa.Table.from_batches(held).combine_chunks())

    columns = tiles.select("key", "n", "set", "component", "bitmap")
    return columns.repartition("key").sortWithinPartitions("key", "n", "set").mapInArrow(run, "a long, b long").distinct()


def shared_tiles(sets: DataFrame) -> DataFrame:
    """key, set and the number of rows of every tile with several sets.

    Tiles of the same sets are one.  A tile of more than ``BLOCK_ROWS`` sets is cut into
    blocks, and every two blocks make a tile."""
    keys = one_each(sets, "keys").select("set", F.explode("keys").alias("key"))
    tile = Window.partitionBy("key")
    members = F.struct(F.count("*").over(tile).alias("rows"), F.min("set").over(tile), F.bit_xor(F.xxhash64("set")).over(tile))
    shared = stored(keys.withColumn("members", members).where("members.rows > 1"), "shared_keys")
    kept = shared.groupBy("members").agg(F.min("key").alias("key")).select("key")
    tiles = shared.join(kept, "key", "left_semi").select("key", "set", F.col("members.rows").alias("rows"))
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.hash("set"), F.col("blocks"))
    cut = tiles.withColumn("blocks", blocks).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64("key", F.least(own, "other"), F.greatest(own, "other"))
    return stored(cut.select(F.when(F.col("blocks") > 1, pair).otherwise(F.col("key")).alias("key"), "set", "rows"), "tiles")


def verify(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by exact intersection."""
    names = pairs.selectExpr("a set").unionByName(pairs.selectExpr("b set")).distinct()
    needed = one_each(sets).join(names, "set").select("id")
    few = needed.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    texts = docs.join(F.broadcast(needed) if few else needed, "id", "left_semi")

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch["text"], size))
            yield pa.RecordBatch.from_pydict({
                "set": pa.array([set_name(h) for h in found], pa.int64()), "ngrams": pa.array([h.tobytes() for h in found], pa.binary()),
            })

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(value.as_buffer(), np.uint64) for value in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = stored(texts.select("text").mapInArrow(ngrams, "set long, ngrams binary").dropDuplicates(["set"]), "ngrams")
    first, second = found.selectExpr("set a", "ngrams x"), found.selectExpr("set b", "ngrams y")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(similar, "a long, b long")


def link_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """id, n_shingles and component_id (smallest id reachable by links) of every
    row of ``docs`` (id, text).  Documents are linked if their sets of ``size``-word
    n-grams, A-Z in lower case, have a Jaccard similarity of at least ``percent``."""
    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    sets = stored(describe_sets(docs, size, percent, common_ngrams(docs, size)), "sets")
    tiles = shared_tiles(sets)
    bitmaps = one_each(sets, "n", "bitmap").drop("id")
    rows = tiles.join(bitmaps, "set")
    found = stored(compare_tiles(rows.withColumn("component", F.col("set")), percent, forest=True), "pairs")
    labels = connected_components(verify(found, docs, sets, size, percent))
    # Large tiles can hold more links between what are still different components.
    large = tiles.where(F.col("rows") > SMALL_TILE).join(labels.withColumnRenamed("node", "set"), "set", "left")
    large = large.withColumn("component", F.coalesce("component", "set"))
    tile = Window.partitionBy("key")
    large = large.withColumn("open", F.min("component").over(tile) != F.max("component").over(tile)).where("open")
    found = stored(compare_tiles(large.join(bitmaps, "set"), percent, forest=False), "pairs")
    links = verify(found, docs, sets, size, percent)
    labels = connected_components(links.unionByName(labels.selectExpr("node a", "component b")))
    groups = sets.join(labels.withColumnRenamed("node", "set"), "set", "left").select("id", "n", "set", F.coalesce("component", "set").alias("component"))
    smallest = groups.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return groups.join(smallest, "component", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("smallest", "id")).alias("component_id")
    )


def keep_one_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text and any other columns, all unchanged) with only the
    document of the smallest id of each component.

    Documents without an id get one from their text, above the usual ids, so they
    are compared like others.  Those without words too are no copies and all stay."""
    from_text = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    nameless = F.col("doc_id").isNull() & ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # Rows are wrapped, so that their columns can have any names.
    key = F.coalesce(F.col("doc_id").cast("long"), from_text)
    keyed = docs.where(~nameless).select(key.alias("id"), "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    groups = link_near_copies(keyed.select("id", "text"), size, percent)
    kept = groups.where("id = component_id").select("id").distinct()
    first = keyed.join(kept, "id", "left_semi").dropDuplicates(["id", "text"])
    return first.select("row.*").unionByName(docs.where(nameless))
