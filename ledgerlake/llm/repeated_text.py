"""Remove word windows that an earlier document already has.

Documents are grouped into chunks that follow one another in id order.  Finding
the windows that occur in several chunks takes two rounds between the chunks and
a number of shards, each of which looks after a part of all hash values:

1. Every chunk sends a count-min sketch of its windows, as the cells that it uses.
   A shard merges the sketches and tells each chunk which of its cells other chunks
   use too.  Cells are shared by several windows, so counts come out too high but
   never too low, and no repeated window is lost.
2. Every chunk sends the exact hashes of its windows in those cells only, and learns
   which of them an earlier chunk has.

Repeats within a chunk are found there.  No round gathers the windows of all
documents, and a window that most documents hold counts once per chunk.  A window
is told by a 64-bit hash of its words.

Defined results for unusual rows: null, empty and short texts lose nothing; a null id
counts as the last; rows that repeat an id don't remove each other's words, others
with equal texts do; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.stored import stored
from ledgerlake.llm.words import find_words, text_blocks, window_hashes

CHUNK_BYTES = 4 << 20
SHARD_BYTES = 48 << 20
CELLS_PER_BYTE = 1.4  # about eight cells for each window

SKETCH, EXACT = 0, 1


class Windows(NamedTuple):
    """Windows of a chunk's documents, which are in id order."""

    hash: np.ndarray
    first_word: np.ndarray
    row: np.ndarray
    word_counts: np.ndarray


def in_id_order(docs: pa.Table) -> tuple[np.ndarray, pa.Table]:
    ids = docs["id"].combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], docs.take(order)


def find_windows(texts: pa.ChunkedArray, size: int) -> Windows:
    hashes, firsts, rows, counts, before = [], [], [], [np.empty(0, np.int64)], 0
    for start, data, offsets in text_blocks(texts):
        words = find_words(data, offsets)
        found, first = window_hashes(words, size)
        hashes.append(found)
        firsts.append(first + before)
        rows.append(words.row[first] + start)
        counts.append(np.bincount(words.row, minlength=len(offsets) - 1))
        before += len(words.row)
    none = np.empty(0, np.int64)
    joined = [np.concatenate(part) if part else none for part in (hashes, firsts, rows)]
    return Windows(joined[0].astype(np.uint64), joined[1], joined[2], np.concatenate(counts))


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes >> np.uint64(40)) % np.uint64(shards)


def cells_of(hashes: np.ndarray, shards: int, width: int) -> np.ndarray:
    """Cell of each window, numbered through all shards."""
    return shard_of(hashes, shards) * np.uint64(width) + (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(width)


def pack_steps(values: np.ndarray) -> bytes:
    """Sorted values as differences, byte by byte, so that they compress well."""
    return np.diff(values, prepend=values[:1] * 0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_steps(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel().cumsum(dtype=np.int64)


def per_shard(values: np.ndarray, shard: np.ndarray, shards: int) -> list[np.ndarray]:
    return np.split(values, np.searchsorted(shard, np.arange(1, shards)))


def unpack_bits(answers: pa.Table, step: int, lengths: np.ndarray) -> np.ndarray:
    """Answers of one round, put together in shard order."""
    bits = {s.as_py(): b for s, k, b in zip(answers["shard"], answers["step"], answers["bits"]) if k.as_py() == step}
    parts = [np.unpackbits(np.frombuffer(bits[s].as_buffer(), np.uint8), count=n).astype(bool) for s, n in enumerate(lengths) if n]
    return np.concatenate(parts or [np.empty(0, bool)])


def id_limits(docs: DataFrame, chunks: int) -> np.ndarray:
    """Ids at which the chunks after the first begin."""
    shares = [n / chunks for n in range(1, chunks)]
    if not shares:
        return np.empty(0, np.int64)
    found = docs.agg(F.percentile_approx("id", shares, 100 * chunks)).first()[0]
    return np.array(found or [], np.int64)


def remove_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` (id, text) without the words that stand in a window of ``size``
    words which also begins in a document with a smaller id.

    Returns id, text (kept words joined by one space), n_words and n_removed."""
    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    limits = id_limits(docs, total // CHUNK_BYTES + 1)
    shards = total // SHARD_BYTES + 1
    width = int(total * CELLS_PER_BYTE / shards) + 64

    @F.pandas_udf("int")
    def chunk_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, ids.fillna(np.iinfo(np.int64).max).to_numpy(np.int64), side="right"))

    chunks = docs.withColumn("chunk", chunk_of("id"))

    def send_cells(key: tuple, docs: pa.Table) -> pa.Table:
        cells = np.unique(cells_of(find_windows(docs["text"], size).hash, shards, width))
        parts = per_shard(cells % np.uint64(width), cells // np.uint64(width), shards)
        rows = [(s, key[0].as_py(), pack_steps(part)) for s, part in enumerate(parts) if len(part)]
        return message(rows)

    def message(rows: list[tuple]) -> pa.Table:
        shard, chunk, values = zip(*rows) if rows else ((), (), ())
        return pa.table({"shard": pa.array(shard, pa.int32()), "chunk": pa.array(chunk, pa.int32()), "values": pa.array(values, pa.binary())})

    def answer(sent: pa.Table, step: int, bits: list[np.ndarray]) -> pa.Table:
        packed = pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())
        return pa.table({"chunk": sent["chunk"], "shard": sent["shard"], "step": pa.array([step] * len(bits), pa.int32()), "bits": packed})

    def merge_sketches(sent: pa.Table) -> pa.Table:
        used, shared = np.zeros(width, bool), np.zeros(width, bool)
        for packed in sent["values"]:
            cells = unpack_steps(packed.as_buffer())
            shared[cells] |= used[cells]
            used[cells] = True
        return answer(sent, SKETCH, [shared[unpack_steps(packed.as_buffer())] for packed in sent["values"]])

    def suspects(hashes: np.ndarray, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Different hashes in cells that other chunks use, by shard, and their shards."""
        cells, which = np.unique(cells_of(hashes, shards, width), return_inverse=True)
        lengths = np.bincount((cells // np.uint64(width)).astype(np.int64), minlength=shards)
        found = np.unique(hashes[unpack_bits(answers, SKETCH, lengths)[which]])
        shard = shard_of(found, shards)
        order = np.argsort(shard, kind="stable")
        return found[order], shard[order]

    def send_hashes(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        found, shard = suspects(find_windows(docs["text"], size).hash, answers)
        return message([(s, key[0].as_py(), part.tobytes()) for s, part in enumerate(per_shard(found, shard, shards)) if len(part)])

    def find_earlier(sent: pa.Table) -> pa.Table:
        sent = sent.take(np.argsort(sent["chunk"].to_numpy()))
        parts = [np.frombuffer(packed.as_buffer(), np.uint64) for packed in sent["values"]]
        _, first, which = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        earlier = first[which] < np.arange(len(which))  # a chunk sends each hash once
        return answer(sent, EXACT, np.split(earlier, np.cumsum([len(part) for part in parts])[:-1]))

    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        ids, docs = in_id_order(docs)
        windows = find_windows(docs["text"], size)
        repeated = np.zeros(len(windows.hash), bool)
        if len(repeated):
            _, first, which = np.unique(windows.hash, return_index=True, return_inverse=True)
            repeated = ids[windows.row] > ids[windows.row[first[which]]]
            found, shard = suspects(windows.hash, answers)
            earlier = np.sort(found[unpack_bits(answers, EXACT, np.bincount(shard.astype(np.int64), minlength=shards))])
            if len(earlier):
                at = np.minimum(np.searchsorted(earlier, windows.hash), len(earlier) - 1)
                repeated |= earlier[at] == windows.hash
        marks = np.zeros(int(windows.word_counts.sum()) + size + 1, np.int32)
        marks[windows.first_word[repeated]] += 1
        marks[windows.first_word[repeated] + size] -= 1
        kept = np.cumsum(marks) == 0
        texts, removed, start = [], [], 0
        for text, count in zip(docs["text"], windows.word_counts.tolist()):
            words, keep = (text.as_py() or "").encode().split(), kept[start : start + count]
            texts.append(b" ".join(words if keep.all() else compress(words, keep.tolist())))
            removed.append(count - int(keep.sum()))
            start += count
        return pa.table({
            "id": docs["id"], "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array(windows.word_counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
        })

    sent, answered = "shard int, chunk int, values binary", "chunk int, shard int, step int, bits binary"
    shared = chunks.groupBy("chunk").applyInArrow(send_cells, sent).groupBy("shard").applyInArrow(merge_sketches, answered)
    shared = stored(shared, "shared_cells")
    exact = chunks.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(send_hashes, sent)
    earlier = stored(exact.groupBy("shard").applyInArrow(find_earlier, answered), "earlier_windows")
    answers = shared.unionByName(earlier)
    return (
        chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
        .applyInArrow(remove, "id long, text string, n_words long, n_removed long")
    )
