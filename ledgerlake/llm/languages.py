"""Tell the language of texts with hyperdimensional profiles.

Every letter has a random vector of signs, drawn from a hash of its code point, so no
table of letters is stored.  Three letters in a row are bound into one vector: the
first two are permuted by their place, then all three are multiplied.  The vectors of
all trigrams of a text add up to the text's vector, and the unit vectors of all texts
of a language to its profile.  A text has the language whose profile is nearest by
cosine, after the mean of all profiles is taken off both: what all languages share
tells nothing.

Letters are compared in lower case.  Anything else, and the ends of a text, count as one
sign that borders words; trigrams with such a sign in the middle are left out.

Defined results for unusual rows: null texts and texts without a letter are ``und`` with
a score of 0, and so is every text if there is nothing to learn from; examples without a
language or a letter teach nothing; repeated rows count as often as they stand there, and
ties go to the language that sorts first.  Texts of any length are read to their end, in
pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import mix

UNKNOWN = "und"
DIMENSIONS = 1024
PIECE = 1 << 17
TILE = 4096
# Unit vectors are added as whole numbers of this size, so sums don't depend on order.
UNIT = 1 << 20


class Profiles(NamedTuple):
    """Languages in order, and a row of ``vectors`` for each."""

    languages: list[str]
    vectors: np.ndarray


@cache
def lower_letters() -> np.ndarray:
    """For every code point its letter in lower case, or 0 if it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def pieces(column: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Blocks of row numbers and text pieces of about ``PIECE`` characters in all.
    Pieces of one text share two characters, so each trigram lies in one piece."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(column):
        text = f"\0{text.as_py() or ''}\0"
        for at in range(0, len(text) - 2, PIECE):
            rows.append(row)
            parts.append(text[at : at + PIECE + 2])
            size += len(parts[-1])
            if size >= PIECE:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def trigrams(rows: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row and packed code points of every trigram with a letter in its middle."""
    letters = lower_letters()[np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")].astype(np.uint64)
    length = np.array([len(part) for part in parts])
    inside = letters != 0
    ends = np.cumsum(length)
    inside[ends - 1] = inside[ends - length] = False  # no trigram reaches over two pieces
    middle = np.flatnonzero(inside)
    packed = letters[middle - 1] << np.uint64(42) | letters[middle] << np.uint64(21) | letters[middle + 1]
    return np.repeat(rows, length)[middle], packed


def bound_vectors(packed: np.ndarray, dimensions: int) -> np.ndarray:
    """The sign vector of every packed trigram, as rows of 1 and -1."""
    words = np.arange(dimensions // 64, dtype=np.uint64)
    low = np.uint64((1 << 21) - 1)
    bits = np.zeros((len(packed), len(words)), np.uint64)
    for place in range(3):
        letter = packed >> np.uint64(21 * place) & low
        bits ^= np.roll(mix(mix(letter + np.uint64(1))[:, None] + words), place, axis=1)
    return 1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32)


def add_trigrams(total: np.ndarray, row: np.ndarray, packed: np.ndarray) -> None:
    """Add the vectors of trigrams to their rows of ``total``.

    Rows are taken together while they share most trigrams, and apart if not, so the
    work stays in proportion to the text in every script."""
    if not len(packed):
        return
    grams, which = np.unique(packed, return_inverse=True)
    first, last = row[0], row[-1] + 1
    if last - first > 1 and (last - first) * len(grams) > 8 * len(packed):
        cut = np.searchsorted(row, (first + last) // 2)
        add_trigrams(total, row[:cut], packed[:cut])
        add_trigrams(total, row[cut:], packed[cut:])
        return
    order = np.argsort(which, kind="stable")
    row, which = row[order] - first, which[order]
    for at in range(0, len(grams), TILE):
        here = slice(*np.searchsorted(which, [at, at + TILE]))
        width = min(TILE, len(grams) - at)
        counts = np.bincount(row[here] * width + which[here] - at, minlength=(last - first) * width)
        total[first:last] += counts.reshape(-1, width).astype(np.float32) @ bound_vectors(grams[at : at + width], total.shape[1])


def text_vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    """The unit vector of every text; zeros for texts without a letter."""
    total = np.zeros((len(column), dimensions), np.float32)
    for rows, parts in pieces(column):
        add_trigrams(total, *trigrams(rows, parts))
    length = np.linalg.norm(total, axis=1, keepdims=True)
    return np.divide(total, length, out=total, where=length > 0)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the vectors of one take a few megabytes."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def learn_profiles(examples: DataFrame, dimensions: int = DIMENSIONS) -> Profiles:
    """Profiles from all rows of ``examples`` (text, lang).

    Each task sends one vector for each language; the driver receives the sums."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            vectors = np.rint(text_vectors(batch["text"], dimensions) * UNIT).astype(np.int64)
            names = batch["lang"].dictionary_encode()
            which = names.indices.to_numpy()
            for i, name in enumerate(names.dictionary.to_pylist()):
                sums[name] = sums.get(name, 0) + vectors[which == i].sum(0)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(sums), pa.string()), "total": pa.array(list(sums.values()), pa.list_(pa.int64()))}
        )

    sums = examples.select("text", "lang").where("lang is not null").mapInArrow(add_up, "lang string, total array<long>")
    places = sums.select("lang", F.posexplode("total").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = places.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("total")).collect()
    totals = {row["lang"]: np.array(row["total"], float) for row in rows}
    languages = sorted(name for name, total in totals.items() if total.any())
    vectors = np.array([totals[name] / np.linalg.norm(totals[name]) for name in languages]).reshape(-1, dimensions)
    return Profiles(languages, vectors.astype(np.float32))


def add_languages(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """All columns of ``docs``, the predicted language ``lang_pred`` and its score from
    0 to 1; columns that already have these names are replaced."""
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, vectors = shared.value
        for batch in slices(batches):
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if languages:
                found = text_vectors(batch[text], vectors.shape[1])
                cosines = (found @ vectors.T).astype(float)
                best = cosines.argmax(1)
                known = found.any(1)
                names = [languages[i] if k else UNKNOWN for i, k in zip(best, known)]
                scores = np.where(known, np.clip(cosines.max(1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"]
            )

    return docs.mapInArrow(predict, schema)
