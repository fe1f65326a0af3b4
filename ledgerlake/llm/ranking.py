"""Rank documents for many queries at once, sharing what the queries have in common.

A document's score for a query is the sum of its scores for the query's terms.  Queries
share terms, so the sums are planned like common subexpressions: every term is an
accumulator, and two accumulators that follow each other in several queries become a new
one, again and again, until no pair is left that two queries share.  Each task works out
every accumulator once for a block of documents, in the order of this graph, and then
adds up the few that a query still has.

The queries are taken in blocks of bounded size, each of which goes over all documents
once for the term counts and once for the scores.  A task keeps the best documents of
each query, so what reaches the final ranking doesn't grow with its documents.

Terms are runs of letters, digits and non-ASCII characters; only A-Z are lower-cased.
Scores are whole numbers, so reruns agree to the last digit.

Defined results for unusual rows: null texts have no terms, and a query without terms, or
whose terms no document has, gets no row; documents without an id count in the statistics
and are never ranked; repeated documents are ranked each; repeated queries are ranked once,
and queries of one id but different texts are ranked apart.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import LOWER, SPACE, find_words, text_blocks

# Query terms, counted once for each query, that are scored in one go.
BLOCK_TERMS = 50_000
# Accumulator values that a task holds at once.
CELLS = 1 << 21

TERM_CLASSES = np.full(256, SPACE, np.uint8)
TERM_CLASSES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


class Sharing(NamedTuple):
    """How queries share accumulators.  Numbers below that of the terms are terms;
    each row of ``sums`` makes the next accumulator of two earlier ones, and ``levels``
    cuts them into runs that only need earlier runs.  ``parts`` has what each query adds."""

    sums: np.ndarray
    levels: list[int]
    parts: list[list[int]]


class Statistics(NamedTuple):
    """Documents with a term, all their terms, and the documents with each term."""

    documents: int
    terms: int
    with_term: np.ndarray


def query_terms(texts: list[str | None]) -> tuple[np.ndarray, list[list[int]]]:
    """Sorted hashes of the terms of all texts, and each text's terms as places there."""
    found = [np.empty(0, np.uint64)] * len(texts)
    for start, data, offsets in text_blocks(pa.array(texts, pa.string())):
        words = find_words(LOWER[data], offsets, TERM_CLASSES)
        for row, part in enumerate(np.split(words.hash, np.searchsorted(words.row, np.arange(1, len(offsets) - 1)))):
            found[start + row] = np.unique(part)
    terms = np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)
    return terms, [np.searchsorted(terms, part).tolist() for part in found]


def share_sums(queries: list[list[int]], terms: int) -> Sharing:
    """Find accumulators that several queries need.

    Terms that many queries have come first in each, so that shared sets lie side by
    side; then pairs of neighbours that at least two queries have are joined, round by
    round."""
    often = Counter(term for query in queries for term in query)
    parts = [sorted(query, key=lambda term: (-often[term], term)) for query in queries]
    sums: list[tuple[int, int]] = []
    levels = [0]
    while True:
        pairs = Counter(pair for part in parts for pair in zip(part, part[1:]))
        joined: dict[tuple[int, int], int] = {}
        for q, part in enumerate(parts):
            kept, at = [], 0
            while at < len(part):
                pair = tuple(part[at : at + 2])
                # Of two overlapping pairs the one that more queries have is joined.
                if pairs[pair] > 1 and pairs[pair] >= pairs[tuple(part[at + 1 : at + 3])]:
                    kept.append(joined.setdefault(pair, terms + len(sums) + len(joined)))
                    at += 2
                else:
                    kept.append(part[at])
                    at += 1
            parts[q] = kept
        if not joined:
            return Sharing(np.array(sums, np.int64).reshape(-1, 2), levels, parts)
        sums += joined
        levels.append(len(sums))


def count_terms(column: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of documents: first row, terms in all of each row, and the row, place
    and number of occurrences of each query term found."""
    for start, data, offsets in text_blocks(column):
        words = find_words(LOWER[data], offsets, TERM_CLASSES)
        place = np.minimum(np.searchsorted(terms, words.hash), max(len(terms) - 1, 0))
        known = np.flatnonzero(terms[place] == words.hash) if len(terms) else np.empty(0, np.int64)
        cells, occurrences = np.unique(words.row[known] * max(len(terms), 1) + place[known], return_counts=True)
        row, place = np.divmod(cells, max(len(terms), 1))
        yield start, np.bincount(words.row, minlength=len(offsets) - 1), row, place, occurrences


def term_statistics(docs: DataFrame, terms: np.ndarray) -> Statistics:
    """Counts over all of ``docs`` (text); tasks send sums, not documents."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            for _, length, _, place, _ in count_terms(batch["text"], shared.value):
                total[:2] += np.count_nonzero(length), length.sum()
                total[2:] += np.bincount(place, minlength=len(total) - 2)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": pa.array(some), "n": pa.array(total[some])})

    total = np.zeros(len(terms) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        total[row["place"]] = row["n"]
    return Statistics(int(total[0]), int(total[1]), total[2:])


def term_weights(statistics: Statistics) -> np.ndarray:
    """Weight of each term: higher for terms that fewer documents have."""
    n = 2 * statistics.documents + 2
    return np.array([math.floor(1000 * math.log(n / (2 * int(df) + 1))) for df in statistics.with_term], np.int64)


def length_norms(length: np.ndarray, statistics: Statistics) -> np.ndarray:
    """100 for a document of mean length, more for longer ones."""
    sizes, which = np.unique(length, return_inverse=True)
    # Python's whole numbers hold the product, which can pass 64 bits.
    norms = [10 + 90 * int(size) * statistics.documents // max(statistics.terms, 1) for size in sizes]
    return np.array(norms, np.int64)[which]


class Best:
    """The best documents of each query that a task has seen."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.least = np.zeros(queries, np.int64)  # a document must score more, or as much with a smaller id
        self.rows: list[list[tuple[int, int]]] = [[] for _ in range(queries)]

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = np.flatnonzero(scores >= max(self.least[query], 1))
        if len(good):
            rows = self.rows[query] + list(zip((-scores[good]).tolist(), ids[good].tolist()))
            self.rows[query] = sorted(rows)[: self.k]
            if len(self.rows[query]) == self.k:
                self.least[query] = -self.rows[query][-1][0]


def score_block(docs: DataFrame, terms: np.ndarray, sharing: Sharing, statistics: Statistics, k: int) -> DataFrame:
    """query (number), id and score of each task's ``k`` best documents of every query."""
    shared = docs.sparkSession.sparkContext.broadcast((terms, term_weights(statistics), sharing, statistics))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, (sums, levels, parts), statistics = shared.value
        best = Best(len(parts), k)
        width = max(1, CELLS // (len(terms) + len(sums) + 1))
        for batch in batches:
            all_ids = batch["id"].to_numpy()
            for start, length, row, place, tf in count_terms(batch["text"], terms):
                value = weights[place] * ((1_000_000_000 * tf) // (1000 * tf + 8 * length_norms(length, statistics)[row]))
                for at in range(0, len(length), width):
                    here = slice(*np.searchsorted(row, [at, at + width]))
                    ids = all_ids[start + at : start + min(at + width, len(length))]
                    table = np.zeros((len(terms) + len(sums), len(ids)), np.int64)
                    table[place[here], row[here] - at] = value[here]
                    for low, high in zip(levels, levels[1:]):
                        table[len(terms) + low : len(terms) + high] = table[sums[low:high, 0]] + table[sums[low:high, 1]]
                    for query, part in enumerate(parts):
                        best.add(query, table[part].sum(0), ids)
        rows = [(query, -score, id) for query, found in enumerate(best.rows) for score, id in found]
        query, score, id = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in (("query", query), ("id", id), ("score", score))})

    return docs.select("id", "text").where("id is not null").mapInArrow(score, "query long, id long, score long")


def query_blocks(queries: Iterable[Row], most: int) -> Iterator[list[Row]]:
    """Cut queries into runs whose texts can't have more than ``most`` terms, or single
    queries that do."""
    block, size = [], 0
    for query in queries:
        terms = len(query["text"] or "") // 2 + 1
        if block and size + terms > most:
            yield block
            block, size = [], 0
        block.append(query)
        size += terms
    if block:
        yield block


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """query_id, rank (from 1), id and score of the ``k`` documents of ``docs`` (id, text)
    that score highest for each row of ``queries`` (id, text); equal scores by id."""
    spark = docs.sparkSession
    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    queries = queries.select("id", "text").distinct()
    found = spark.createDataFrame([], queries.select(F.col("id").alias("query_id")).schema.add("query", "long").add("id", "long").add("score", "long"))
    for number, block in enumerate(query_blocks(queries.toLocalIterator(), block_terms)):
        terms, wanted = query_terms([query["text"] for query in block])
        scored = score_block(docs, terms, share_sums(wanted, len(terms)), term_statistics(docs, terms), k)
        names = spark.createDataFrame([(query["id"], i) for i, query in enumerate(block)], found.select("query_id", "query").schema)
        named = scored.join(F.broadcast(names), "query").withColumn("query", F.col("query") + (number << 32))
        found = found.unionByName(named)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
