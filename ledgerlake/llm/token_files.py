"""Token ids of documents in compact binary files.

A token folder holds two Parquet tables:

``frequencies``
    id, frequency: the coding table that all blocks share, made from the counts
    of all ids.
``blocks``
    part, block: place of the block in document order.  doc_ids, doc_tokens: the
    documents that it holds and their numbers of ids.  n_tokens; stream,
    checkpoints: the coded ids (see :mod:`ledgerlake.llm.rans`); crc32: checksum
    of the ids as little-endian unsigned 32-bit integers.

Blocks hold whole documents in ascending id order and decode independently.

Defined results for unusual rows: null and empty texts have only the end id; a
null document id comes first; repeated rows are all written, one after another; an
empty table gives an empty folder that reads back as no rows.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm import rans
from ledgerlake.llm.stored import stored
from ledgerlake.llm.words import LOWER, SPACE, WHITE_SPACE, find_words, text_blocks

BLOCK_TOKENS = 1 << 19
KNOWN_WORDS = 2_000_000
TEXT_BLOCK = 1 << 20

# A letter or digit next to an ASCII sign always ends a token, apart from
# apostrophes, so the parts of a word can be encoded one by one.
PART_CLASSES = np.full(256, 3, np.uint8)
PART_CLASSES[WHITE_SPACE] = SPACE
PART_CLASSES[[b for b in range(128) if chr(b).isalnum()]] = 1
PART_CLASSES[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) != "'"]] = 2


# Ids of the intermediate table, which fits vocabularies below 65,536 in half the space.
SHORT_IDS, LONG_IDS = "<u2", "<u4"


class WordEncoder:
    """Encodes texts word by word and remembers the words it has met.

    This equals encoding whole texts for tokenizers that lower-case, drop white
    space and never join words."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.end = array("I"), array("q", [0])

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Place of each word among the known ones; new words are encoded."""
        new = [word for word in words if word not in self.known]
        for word, coded in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            self.known[word] = len(self.known)
            self.ids.extend(coded.ids)
            self.end.append(len(self.ids))
        return np.array([self.known[word] for word in words], np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, and how many each text has."""
        raw = data.tobytes()
        if b"<|" in raw:  # names of special tokens count only as they are written
            words = find_words(data, offsets)
        else:
            raw = LOWER[data].tobytes()
            words = find_words(np.frombuffer(raw, np.uint8), offsets, PART_CLASSES)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        _, sample, which = np.unique(words.hash, return_index=True, return_inverse=True)
        spans = zip(words.first[sample].tolist(), words.last[sample].tolist())
        word = self.numbers([raw[a:b] for a, b in spans])[which]
        ids, end = np.frombuffer(self.ids, np.uint32) if self.ids else np.empty(0, np.uint32), np.frombuffer(self.end, np.int64)
        begin, count = end[word], end[word + 1] - end[word]
        places = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return ids[places], np.bincount(words.row, count, len(offsets) - 1).astype(np.int64)


@lru_cache(1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words between tasks."""
    return WordEncoder(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int, id_type: str = LONG_IDS) -> DataFrame:
    """id and token ids (numbers of ``id_type``) of every document."""
    width = np.dtype(id_type).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for start, data, offsets in text_blocks(batch["text"], TEXT_BLOCK):
                ids, counts = encoder.encode(data, offsets)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype(id_type)
                limits = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int64) * width
                tokens = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(counts), [None, pa.py_buffer(limits), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(start, len(counts)), tokens.cast(pa.binary())], ["id", "tokens"]
                )

    return docs.select("id", "text").mapInArrow(run, "id long, tokens binary")


def id_counts(tokens: DataFrame, id_type: str) -> DataFrame:
    """How often each token id occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch["tokens"]:
                found = np.bincount(np.frombuffer(value.as_buffer(), id_type))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen, "count": total[seen]})

    return tokens.select("tokens").mapInArrow(run, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def read_table(frequencies: DataFrame) -> rans.Table:
    """The shared coding table; it has a row for each id of the vocabulary."""
    rows = frequencies.toPandas()
    dense = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    dense[rows["id"]] = rows["frequency"]
    return rans.coding_table(dense)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (id, text) into a token folder at ``path``, which must not
    exist yet."""
    spark = docs.sparkSession
    largest = max(end_id, word_encoder(tokenizer_file).tokenizer.get_vocab_size())
    id_type = SHORT_IDS if largest < 1 << 16 else LONG_IDS
    tokens = stored(encode_texts(docs, tokenizer_file, end_id, id_type), "tokens")
    counts = id_counts(tokens, id_type).toPandas()
    frequencies = rans.scaled_frequencies(counts["count"].to_numpy(np.int64))
    spark.createDataFrame(
        list(zip(counts["id"].tolist(), frequencies.tolist())), "id long, frequency long"
    ).coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(read_table(spark.read.parquet(f"{path}/frequencies")))

    def block(number: int, part: int, held: list[tuple]) -> pa.RecordBatch:
        ids = np.concatenate([ids for _, ids in held])
        stream, checkpoints = rans.encode(ids, table.value)
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()),
            "doc_ids": pa.array([[doc for doc, _ in held]], pa.list_(pa.int64())),
            "doc_tokens": pa.array([[len(ids) for _, ids in held]], pa.list_(pa.int64())),
            "n_tokens": pa.array([len(ids)], pa.int64()),
            "stream": pa.array([stream], pa.binary()), "checkpoints": pa.array([checkpoints], pa.binary()),
            "crc32": pa.array([zlib.crc32(ids)], pa.int64()),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number, part = [], 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                part = batch["part"][0].as_py()
            for doc, value in zip(batch["id"].to_pylist(), batch["tokens"]):
                held.append((doc, np.frombuffer(value.as_buffer(), id_type).astype("<u4")))
                size += len(held[-1][1])
                if size >= BLOCK_TOKENS:
                    yield block(number, part, held)
                    held, size, number = [], 0, number + 1
        if held:
            yield block(number, part, held)

    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id", "tokens")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        run, "part int, block int, doc_ids array<long>, doc_tokens array<long>, n_tokens long, stream binary, checkpoints binary, crc32 long"
    ).write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token folder back: id, start (ids of all documents before it),
    n_tokens and tokens (little-endian unsigned 32-bit ids) of every document."""
    table = spark.sparkContext.broadcast(read_table(spark.read.parquet(f"{path}/frequencies")))
    blocks = spark.read.parquet(f"{path}/blocks")
    # Ids before each part, from one row per part, then before each block.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("start") + F.col("part_start")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                counts = batch["doc_tokens"][row].values.to_numpy()
                ids = rans.decode(batch["stream"][row].as_buffer(), batch["checkpoints"][row].as_buffer(), int(counts.sum()), table.value)
                if zlib.crc32(ids) != batch["crc32"][row].as_py():
                    raise ValueError(f"token block {batch['part'][row]}/{batch['block'][row]} is damaged")
                limits = np.concatenate([[0], np.cumsum(counts)])
                tokens = pa.BinaryArray.from_buffers(
                    pa.binary(), len(counts), [None, pa.py_buffer((limits * 4).astype(np.int32)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(limits[:-1] + batch["start"][row].as_py()), pa.array(counts), tokens],
                    ["id", "start", "n_tokens", "tokens"],
                )

    coded = blocks.join(starts, ["part", "block"]).select("start", "part", "block", "doc_ids", "doc_tokens", "stream", "checkpoints", "crc32")
    return coded.mapInArrow(run, "id long, start long, n_tokens long, tokens binary")
