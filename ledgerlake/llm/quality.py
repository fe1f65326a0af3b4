"""Quality classifier: logistic regression over hashed word n-grams.

Tokens are runs of letters, of digits and of other signs, with their case kept.
Each token and each pair of neighbouring tokens counts in one of ``2**bits``
buckets, and a word said twice in a row also in a bucket for that; a document is
the vector of its bucket counts, scaled to a length of at most 1.  The
weights are learned by follow-the-regularised-leader updates, document by
document, and a score is the sparse dot product through the logistic function.

Learning uses a bounded sample of the labelled rows (``sample_rows``), so it fits
in one task however large the corpus grows; scoring runs over all rows in
parallel and holds one weight vector per task.

Defined results for unusual rows: a null or empty text scores by the bias alone;
rows without a label (null) are not learned from; without any labelled row every
score is 0.5; repeated rows score alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import SPACE, WHITE_SPACE, WINDOW_FACTOR, find_words, mix, text_blocks

TOKEN_CLASSES = np.full(256, 4, np.uint8)
TOKEN_CLASSES[WHITE_SPACE] = SPACE
TOKEN_CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
TOKEN_CLASSES[48:58] = 2

# Added to a vector's squared length, so that a few words say less than many.
SHORT_TEXT = 16.0


@dataclass(frozen=True)
class Settings:
    """Hash width and learning settings."""

    bits: int = 18
    sample_rows: int = 10_000
    passes: int = 4
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01


def bucket_counts(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and count of every n-gram bucket that occurs, by row."""
    words = find_words(data, offsets, TOKEN_CLASSES)
    pair = np.flatnonzero(words.row[1:] == words.row[:-1])
    pairs = mix(words.hash[pair] * WINDOW_FACTOR + words.hash[pair + 1])
    again = pair[words.hash[pair] == words.hash[pair + 1]]
    row = np.concatenate([words.row, words.row[pair], words.row[again]]).astype(np.uint64)
    bucket = np.concatenate([words.hash, pairs, np.zeros(len(again), np.uint64)]) >> np.uint64(64 - bits)
    keys, counts = np.unique((row << np.uint64(bits)) | bucket, return_counts=True)
    return (keys >> np.uint64(bits)).astype(np.int64), (keys & np.uint64((1 << bits) - 1)).astype(np.int64), counts


def unit_vectors(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of the documents' scaled vectors."""
    row, bucket, count = bucket_counts(data, offsets, bits)
    length = np.sqrt(np.bincount(row, count.astype(float) ** 2, len(offsets) - 1) + SHORT_TEXT)
    return row, bucket, count / length[row]


def learn(examples: Iterable[tuple[float, np.ndarray, np.ndarray]], settings: Settings) -> np.ndarray:
    """Weights after some passes over (label, buckets, values); the last weight
    is the bias."""
    examples = list(examples)
    size = (1 << settings.bits) + 1
    push, squares, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    for _ in range(settings.passes):
        for label, buckets, values in examples:
            at, x = np.append(buckets, size - 1), np.append(values, 1.0)
            z, n = push[at], squares[at]
            w = -(z - np.sign(z) * settings.l1) / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)
            w[np.abs(z) <= settings.l1] = 0
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            grown = n + gradient**2
            push[at] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / settings.alpha * w
            squares[at] = grown
    weights = -(push - np.sign(push) * settings.l1) / ((settings.beta + np.sqrt(squares)) / settings.alpha + settings.l2)
    weights[np.abs(push) <= settings.l1] = 0
    return weights


def score_texts(column: pa.Array, weights: np.ndarray, bits: int) -> np.ndarray:
    """Score between 0 and 1 of every text."""
    scores = [np.empty(0)]
    for _, data, offsets in text_blocks(column):
        row, bucket, value = unit_vectors(data, offsets, bits)
        total = np.bincount(row, weights[bucket] * value, len(offsets) - 1) + weights[-1]
        scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
    return np.concatenate(scores)


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> np.ndarray:
    """Weights learned from labelled documents.

    ``docs`` has id and text; ``labels`` has id and label (1 good, 0 poor).  If
    more than ``sample_rows`` are labelled, those with the smallest hashed ids
    are learned from."""
    sample = labels.where("label is not null").orderBy(F.xxhash64("id"), "id").limit(settings.sample_rows)
    examples = docs.select("id", "text").join(F.broadcast(sample), "id").select("id", "text", "label")

    def learn_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = []
        for batch in batches:
            labels = batch["label"].to_pylist()
            for start, data, offsets in text_blocks(batch["text"]):
                row, bucket, value = unit_vectors(data, offsets, settings.bits)
                cut = np.searchsorted(row, np.arange(len(offsets)))
                bucket, value = bucket.astype(np.int32), value.astype(np.float32)
                vectors += [
                    (labels[start + i], bucket[cut[i] : cut[i + 1]], value[cut[i] : cut[i + 1]])
                    for i in range(len(offsets) - 1)
                ]
        weights = learn(vectors, settings).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"weights": pa.array([weights.tobytes()], pa.binary())})

    ordered = examples.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "text", "label")
    return np.frombuffer(ordered.mapInArrow(learn_all, "weights binary").first()["weights"], np.float32)


def add_scores(docs: DataFrame, weights: np.ndarray, text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """All columns of ``docs`` and a score between 0 and 1, higher for better
    text; a column named score is replaced."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    schema = docs.withColumn("score", F.lit(0.0)).schema

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(batch[text], shared.value, settings.bits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(score_batches, schema)


def keep_good(docs: DataFrame, weights: np.ndarray, least: float, text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose score is at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch[text], shared.value, settings.bits) >= least))

    return docs.mapInArrow(filter_batches, docs.schema)
