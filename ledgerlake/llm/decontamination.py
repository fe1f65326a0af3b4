"""Find benchmark passages in documents, with a few edits allowed.

A passage of m characters with at most k edits keeps at least m + 1 - q - kq of
its q-grams, and the diagonals (place in the text less place in the passage) of
those lie within k of one another.  So shared q-grams are counted in overlapping
bands of diagonals; only bands that reach the bound are aligned, within the band,
to verify the number of edits.  No passage within its edit budget is missed.

Texts are compared as UTF-8, in lower case and with runs of white space as one
space.  The budget is one edit in ``CHARS_PER_EDIT`` characters, fewer where the
bound would vanish.  Q-grams of one or two signs in turn, such as the blanks of
fill-in questions, say nothing about a passage and are not counted on either side.

Defined results for unusual rows: null, empty and shorter texts hold no passage;
passages without a counted q-gram name nothing and are left out; each occurrence is
returned, for each repeated row; repeated passages share their smallest id; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import BYTE_FACTOR, SPACE, WINDOW_FACTOR, WORD_CLASSES, text_blocks

Q = 16
CHARS_PER_EDIT = 20
FILTER_BITS = 20
INDEX_BYTES = 32 << 20


class Index(NamedTuple):
    """Passages, and their q-grams sorted by hash with a table of hash prefixes."""

    ids: list[int]
    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    prefixes: np.ndarray


def folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes with white space joined, and which of them were kept."""
    space = WORD_CLASSES[data] == SPACE
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    return np.where(space, np.uint8(0x20), data)[keep], keep


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the Q bytes from each place on."""
    count = len(data) - Q + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    eight = np.ndarray(count + 8, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    value = eight[:count] * BYTE_FACTOR
    value ^= value >> np.uint64(29)
    value += eight[8:]
    value *= WINDOW_FACTOR
    return value ^ (value >> np.uint64(32))


def telling(data: np.ndarray) -> np.ndarray:
    """Which q-grams are more than one or two signs in turn."""
    changes = np.cumsum(np.r_[0, data[2:] != data[:-2]])
    return changes[Q - 2 :] > changes[: len(changes) - Q + 2]


def build_index(items: list[tuple[int, str]]) -> Index:
    """Index of benchmark passages (id, text)."""
    texts: dict[bytes, int] = {}
    for key, text in sorted(items):
        text = pc.utf8_lower(text.strip()).as_py()
        data = folded(np.frombuffer(text.encode(), np.uint8))[0].tobytes()
        if len(data) >= Q and telling(np.frombuffer(data, np.uint8)).any():
            texts.setdefault(data, key)
    arrays = [np.frombuffer(text, np.uint8) for text in texts]
    length = np.array([len(text) for text in arrays], np.int64)
    places = [np.flatnonzero(telling(text)) for text in arrays]
    grams = np.array([len(p) for p in places], np.int64)
    edits = np.minimum(length // CHARS_PER_EDIT, (grams - 1) // Q)
    hashes = [gram_hashes(text)[p] for text, p in zip(arrays, places)]
    item = np.repeat(np.arange(len(arrays)), grams)
    place = np.concatenate(places or [np.empty(0, np.int64)])
    hashes = np.concatenate(hashes or [np.empty(0, np.uint64)])
    order = np.argsort(hashes, kind="stable")
    prefixes = np.zeros(1 << FILTER_BITS, bool)
    prefixes[hashes >> np.uint64(64 - FILTER_BITS)] = True
    return Index(list(texts.values()), arrays, edits, grams - edits * Q, hashes[order], item[order], place[order], prefixes)


def fewest_edits(text: np.ndarray, item: np.ndarray, low: int, high: int) -> int:
    """Fewest edits that turn ``item`` into a part of ``text``, with diagonals
    from ``low`` to ``high``."""
    width = np.arange(high - low + 1)
    padded = np.zeros(len(item) + len(width), np.int16)  # 0 equals no character
    start, end = max(low, 0), min(high + len(item), len(text))
    padded[start - low : end - low] = text[start:end]
    # A place outside the text can't begin or continue the alignment for free.
    row = np.where((low + width >= 0) & (low + width <= len(text)), 0, len(item))
    for step, byte in enumerate(item):
        best = row + (padded[step : step + len(width)] != byte)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - width) + width
    return int(row.min())


def find_passages(data: np.ndarray, offsets: np.ndarray, index: Index) -> Iterator[tuple[int, int, int, int]]:
    """Row, item, start (bytes of the folded text) and edits of each passage."""
    hashes = gram_hashes(data)
    at = np.flatnonzero(index.prefixes[hashes >> np.uint64(64 - FILTER_BITS)])
    first = np.searchsorted(index.hashes, hashes[at], side="left")
    count = np.searchsorted(index.hashes, hashes[at], side="right") - first
    row = np.searchsorted(offsets, at, side="right") - 1
    count[at + Q > offsets[row + 1]] = 0
    if not count.any():
        return
    posting = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    row, at = np.repeat(row, count), np.repeat(at, count)
    item = index.item[posting]
    diagonal = at - offsets[row] - index.place[posting]
    # Bands of k + 1 diagonals; two neighbours hold any k + 1 diagonals whole.
    band = diagonal // (index.edits[item] + 1)
    order = np.lexsort((band, item, row))
    row, item, band, diagonal = row[order], item[order], band[order], diagonal[order]
    new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(band) != 0)])
    shared = np.diff(np.r_[new, len(row)])
    follows = np.r_[(np.diff(row[new]) == 0) & (np.diff(item[new]) == 0) & (np.diff(band[new]) == 1), False]
    both = shared + np.where(follows, np.r_[shared[1:], 0], 0)
    done: tuple[int, int, int] | None = None
    for k in np.flatnonzero(both >= index.needed[item[new]]):
        doc, which, begin = int(row[new[k]]), int(item[new[k]]), int(band[new[k]])
        if done and done[:2] == (doc, which) and begin <= done[2]:
            continue  # the same occurrence, seen from the next band
        text, passage, edits = data[offsets[doc] : offsets[doc + 1]], index.texts[which], int(index.edits[which])
        hits = diagonal[new[k] : new[k] + both[k]]
        values, times = np.unique(hits, return_counts=True)
        main = int(values[np.argmax(times)])
        if main >= 0 and np.array_equal(text[main : main + len(passage)], passage):
            distance = 0
        else:
            distance = fewest_edits(text, passage, begin * (edits + 1) - edits, (begin + 2) * (edits + 1) - 1 + edits)
        if distance <= edits:
            done = (doc, which, begin + 1)
            yield doc, which, max(main, 0), distance


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Indexes of the benchmark (item_id, text), each of at most about
    ``INDEX_BYTES`` of text, so that any number of passages can be searched for."""
    benchmark = benchmark.select("item_id", "text").where("text is not null and item_id is not null")
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // INDEX_BYTES + 1
    for number in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(build_index([tuple(row) for row in rows]))


def search_column(column: pa.Array, index: Index) -> Iterator[tuple[int, int, int, int]]:
    """Row, item id, start (code points) and edits of each passage in a column."""
    for first, data, offsets in text_blocks(pc.utf8_lower(column)):
        joined, keep = folded(data)
        starts = offsets - np.searchsorted(np.flatnonzero(~keep), offsets)
        for row, item, start, edits in find_passages(joined, starts, index):
            raw, kept = (part[offsets[row] : offsets[row + 1]] for part in (data, keep))
            before = raw[: np.flatnonzero(kept)[start]]
            yield first + row, index.ids[item], int(np.count_nonzero((before & 0xC0) != 0x80)), edits


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark passage found in ``docs`` (id, text): id, item_id,
    start (code points before the passage, up to its edits) and edits."""
    types = {"id": pa.int64(), "item_id": pa.int64(), "start": pa.int32(), "edits": pa.int32()}

    def search(index: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(batch["id"][row].as_py(), *rest) for row, *rest in search_column(batch["text"], index.value)]
                columns = list(zip(*found)) or [()] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

        return docs.select("id", "text").mapInArrow(run, "id long, item_id long, start int, edits int")

    return reduce(DataFrame.unionByName, map(search, benchmark_blocks(benchmark)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, that hold no benchmark passage."""

    def remove(docs: DataFrame, index: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in search_column(batch[text], index.value)]] = False
                yield batch.filter(pa.array(keep))

        return docs.mapInArrow(run, docs.schema)

    return reduce(remove, benchmark_blocks(benchmark), docs)
