"""Link the tokens that two tokenizers make of the same text.

Both tokenizers encode each text in full.  Where a token of both ends at the same byte,
the text is cut into groups, and all tokens of the two sides in one group are linked.
A shared end before tokens that start with a space, on both sides, is an anchor: it cuts
the text into windows, mostly one word long, which are the same wherever the same token
ids stand.  So the windows of a block of texts are told apart by their ids, and each is
aligned once.

How often two ids are linked is counted over all documents.  These counts are looked up
in shares of bounded size, each of which goes over the linked ids of all documents once,
so no task holds more of them than one share, however many there are.

Defined results for unusual rows: null and empty texts, and texts that a tokenizer does
not give back byte by byte, have no tokens, zeros everywhere and an empty digest; null ids
stay null; every repeated row counts as a document; an empty table gives an empty result.
A text is aligned in one piece, which takes memory in proportion to the longest text.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.stored import stored
from ledgerlake.llm.words import mix

# How byte-level vocabularies split text before joining bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes that byte-level vocabularies write as the character of the same number; the
# others follow, in order, from character 256 on.
PLAIN_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SPACE_MARK = "▁"

ID_BITS = 20
BLOCK_CHARS = 1 << 19
SHARE_PAIRS = 4_000_000

DIGEST_COLUMNS = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


class Vocabulary(NamedTuple):
    """Bytes and length of every token, and whether it starts with a space."""

    tokens: list[bytes]
    length: np.ndarray
    spaced: np.ndarray


def vocabulary(tokens: list[bytes]) -> Vocabulary:
    if len(tokens) >> ID_BITS:
        raise ValueError(f"a vocabulary can have at most {1 << ID_BITS} tokens")
    return Vocabulary(tokens, np.array([len(t) for t in tokens]), np.array([t.startswith(b" ") for t in tokens]))


def byte_level_tokens(tokenizer_file: str) -> list[bytes]:
    """Bytes of each token of a byte-level vocabulary; special tokens have none."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = json.load(file)
    rest = [b for b in range(256) if b not in PLAIN_BYTES]
    byte_of = {chr(b): b for b in PLAIN_BYTES} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {token["id"] for token in model["added_tokens"]}
    ids = model["model"]["vocab"]
    tokens = [b""] * (max([*ids.values(), *special]) + 1)
    for text, number in ids.items():
        if number not in special:
            tokens[number] = bytes(byte_of[c] for c in text)
    return tokens


def piece_bytes(piece: str) -> bytes:
    """Bytes of a sentence piece."""
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(SPACE_MARK, " ").encode()


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first``, ``first + 1``, ... of each range, ``count`` of them."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


class Side(NamedTuple):
    """Tokens of one tokenizer: ids, whether each is the last of its group, and where the
    windows end."""

    ids: np.ndarray
    last: np.ndarray
    ends: np.ndarray

    def starts(self) -> np.ndarray:
        return np.append(0, self.ends[:-1])

    def names(self) -> np.ndarray:
        """A hash of each window's ids and their order."""
        start = self.starts()
        place = np.arange(len(self.ids)) - np.repeat(start, self.ends - start)
        return np.add.reduceat(mix((place << ID_BITS | self.ids).astype(np.uint64) + np.uint64(1)), start)

    def take(self, windows: np.ndarray) -> Side:
        start = self.starts()[windows]
        size = self.ends[windows] - start
        at = ranges(start, size)
        return Side(self.ids[at], self.last[at], np.cumsum(size))


class Windows(NamedTuple):
    """Aligned windows: digest and number of groups of each, the id pairs of all links,
    and where each window's pairs end."""

    digests: list[bytes]
    groups: np.ndarray
    pairs: np.ndarray
    pair_ends: np.ndarray


class Aligner:
    """Encodes texts with both tokenizers and links the tokens.

    ``byte_file`` is a byte-level vocabulary whose ids are in the order of its merges;
    ``piece_file`` is a sentence piece model that puts a space before each text."""

    def __init__(self, byte_file: str, piece_file: str):
        tokens = byte_level_tokens(byte_file)
        ranks = {token: number for number, token in enumerate(tokens) if token}
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a = vocabulary(tokens)
        self.b = vocabulary([piece_bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.vocab_size())])
        # Ids as they stand in a digest: inside a group, and at the end of its side.
        self.a_texts, self.b_texts = (
            np.array([[f"{i},".encode() for i in range(len(side.tokens))], [f"{i}{end}".encode() for i in range(len(side.tokens))]], object)
            for side, end in ((self.a, "|"), (self.b, ";"))
        )

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none if one of them does not give the text back."""
        if not text:
            return [], []
        whole = f" {text}".encode()
        a, b = self.bytes.encode_ordinary(f" {text}"), self.pieces.encode(text)
        same = b"".join([self.a.tokens[i] for i in a]) == whole == b"".join([self.b.tokens[i] for i in b])
        return (a, b) if same else ([], [])

    def cut(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[Side, Side]:
        """Where groups and windows of some texts end; ``ends_a`` and ``ends_b`` say where
        the texts do."""
        at_a, at_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        token_ends = np.zeros((2, at_a[-1] + 1), bool)
        token_ends[0, at_a] = token_ends[1, at_b] = True
        shared = token_ends.all(0)
        group_a, group_b = shared[at_a], shared[at_b]
        last_a, last_b = np.flatnonzero(group_a) + 1, np.flatnonzero(group_b) + 1
        anchor = np.append(self.a.spaced[a], True)[last_a] & np.append(self.b.spaced[b], True)[last_b]
        anchor |= np.isin(last_a, ends_a) & np.isin(last_b, ends_b)
        return Side(a, group_a, last_a[anchor]), Side(b, group_b, last_b[anchor])

    def align_windows(self, a: Side, b: Side) -> Windows:
        """Align windows that follow each other."""
        ends = np.stack([a.ends, b.ends])
        # Number of the group of each token; both sides have the same groups.
        group_a, group_b = (np.cumsum(side.last) - side.last for side in (a, b))
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        before_a, before_b = np.cumsum(in_a), np.cumsum(in_b) - in_b
        texts = np.empty(len(a.ids) + len(b.ids), object)
        texts[np.arange(len(a.ids)) + before_b[group_a]] = self.a_texts[a.last.astype(int), a.ids]
        texts[np.arange(len(b.ids)) + before_a[group_b]] = self.b_texts[b.last.astype(int), b.ids]
        texts, limits = texts.tolist(), [0, *ends.sum(0).tolist()]
        digests = [b"".join(texts[i:j]) for i, j in zip(limits, limits[1:])]
        # Each token of one side meets all tokens of its group on the other side.
        met = in_b[group_a]
        pairs = np.repeat(a.ids, met) << ID_BITS | b.ids[ranges(before_b[group_a], met)]
        return Windows(digests, np.diff(np.cumsum(a.last)[a.ends - 1], prepend=0), pairs, np.cumsum(met)[a.ends - 1])

    def align(self, texts: list[str | None]) -> dict[str, list]:
        """Token, group and link numbers of each text, the digest of its groups, and its
        linked id pairs with their numbers of links."""
        coded = [self.encode(text) for text in texts]
        count_a, count_b = (np.array([len(c[side]) for c in coded]) for side in (0, 1))
        none = np.zeros(len(texts), np.int64)
        if not count_a.any():
            empty = [none[:0]] * len(texts)
            return {"n_a": none, "n_b": none, "n_groups": none, "n_links": none, "groups_sha256": [""] * len(texts), "pairs": empty, "times": empty}
        a, b = (np.concatenate([np.array(c[side], np.int64) for c in coded]) for side in (0, 1))
        ends_a = np.cumsum(count_a)
        a, b = self.cut(a, b, ends_a, np.cumsum(count_b))
        # Windows of the same ids are aligned once.
        _, sample, which = np.unique(a.names() ^ mix(b.names()), return_index=True, return_inverse=True)
        windows = self.align_windows(a.take(sample), b.take(sample))
        row = np.searchsorted(ends_a, a.starts(), side="right")
        limits = np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
        names, digests = which.tolist(), []
        for i, j in zip(limits, limits[1:]):
            whole = b"".join([windows.digests[w] for w in names[i:j]])
            digests.append(hashlib.sha256(whole[:-1]).hexdigest() if whole else "")
        # The pairs of a text are those of its windows, each as often as the window.
        cells, often = np.unique(row * len(sample) + which, return_counts=True)
        rows, kinds = np.divmod(cells, len(sample))
        first = np.append(0, windows.pair_ends[:-1])
        size = windows.pair_ends - first
        key = np.repeat(rows, size[kinds]) << 2 * ID_BITS | windows.pairs[ranges(first[kinds], size[kinds])]
        order = np.argsort(key)
        key, links = key[order], np.repeat(often, size[kinds])[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        key, links = key[new], np.add.reduceat(links, new)
        cuts = np.searchsorted(key >> 2 * ID_BITS, np.arange(1, len(texts)))
        times = np.split(links, cuts)
        return {
            "n_a": count_a, "n_b": count_b, "n_groups": np.bincount(row, windows.groups[which], len(texts)).astype(np.int64),
            "n_links": np.array([part.sum() for part in times]), "groups_sha256": digests,
            "pairs": np.split(key & ((1 << 2 * ID_BITS) - 1), cuts), "times": times,
        }


@lru_cache(1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of this Python worker; its vocabularies are loaded once."""
    return Aligner(byte_file, piece_file)


def text_runs(texts: list[str | None], most: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Runs of texts with about ``most`` characters in all."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def aligned_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``DIGEST_COLUMNS`` of every document, and its linked id pairs with how many
    links each has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_file, piece_file)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for start, end in text_runs(texts):
                found = both.align(texts[start:end])
                lists = {name: pa.array(found.pop(name), pa.list_(pa.int64())) for name in ("pairs", "times")}
                rows = {name: batch[name].slice(start, end - start) for name in ("row", "id")}
                yield pa.RecordBatch.from_pydict(rows | {name: pa.array(values) for name, values in found.items()} | lists)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("id").cast("long").alias("id"), "text")
    return numbered.mapInArrow(
        run, "row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, n (documents that hold it linked), and whether no pair of the same first id
    has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return counts.withColumn("best", F.col("n") == most)


def look_up(aligned: DataFrame, share: DataFrame) -> DataFrame:
    """``DIGEST_COLUMNS`` with what one share of the counts adds to each document:
    n_best (links of best pairs) and count_sum (counts of all links)."""
    table = share.toArrow()
    pair = table["pair"].to_numpy()
    order = np.argsort(pair)
    shared = aligned.sparkSession.sparkContext.broadcast(
        tuple(table[name].to_numpy()[order] for name in ("pair", "n", "best"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            pairs, times = (batch[name].flatten().to_numpy() for name in ("pairs", "times"))
            ends = np.append(0, np.cumsum(batch["pairs"].value_lengths().to_numpy()))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            times = times * (known[at] == pairs) if len(known) else times * 0
            columns = {name: batch[name] for name in DIGEST_COLUMNS}
            for name, values in (("n_best", best), ("count_sum", n)):
                total = np.append(0, np.cumsum(times * values[at] if len(known) else times))
                columns[name] = pa.array(total[ends[1:]] - total[ends[:-1]])
            yield pa.RecordBatch.from_pydict(columns)

    schema = aligned.select(*DIGEST_COLUMNS).schema.add("n_best", "long").add("count_sum", "long")
    return aligned.select(*DIGEST_COLUMNS, "pairs", "times").mapInArrow(run, schema)


def link_tokens(docs: DataFrame, byte_file: str, piece_file: str, share_pairs: int = SHARE_PAIRS) -> DataFrame:
    """For every row of ``docs`` (id, text): tokens of both sides, groups and links, the
    links whose pair is the most frequent one of its first id, the sum of all links'
    counts, and the SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``."""
    aligned = stored(aligned_texts(docs, byte_file, piece_file), "aligned")
    counts = stored(pair_counts(aligned), "pair_counts")
    shares = max(1, -(-counts.count() // share_pairs))
    share = F.pmod(F.xxhash64("pair"), F.lit(shares))
    parts = [look_up(aligned, counts.where(share == i)) for i in range(shares)]
    sums = [F.sum(name).alias(name) for name in ("n_best", "count_sum")]
    return reduce(DataFrame.unionByName, parts).groupBy(*DIGEST_COLUMNS).agg(*sums).drop("row")
