"""Language profiles, lexical ranking and token links against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import jobs, languages, ranking, token_links

# Texts made up for these tests: odd signs, many scripts, no letters, no spaces.
ODD_TEXTS = [
    None, "", " ", "a", "?!", "½ 7", "don't   stop\n\n\tnow ", "ÀÉÎ naïve café", "日本語のテキスト 한국어", "👩‍👩‍👧 ok ☕", "x" * 3000,
    "▁already marked", "<s> <|endoftext|> </s>", "tab\tand\r\nline\x00end", "1234567 89,000.5", "a" + " " * 50 + "b", "é İstanbul ǅ",
]


def plain_vector(text: str, dimensions: int) -> np.ndarray:
    signs = [c.lower()[0] if c.isalpha() else "\0" for c in f"\0{text}\0"]
    total = np.zeros(dimensions)
    for a, b, c in zip(signs, signs[1:], signs[2:]):
        if b != "\0":
            packed = ord(a) << 42 | ord(b) << 21 | ord(c)
            total += languages.bound_vectors(np.array([packed], np.uint64), dimensions)[0]
    return total / (np.linalg.norm(total) or 1)


def test_text_vectors_are_sums_over_all_trigrams(monkeypatch):
    column = pa.array(ODD_TEXTS, pa.string())
    want = np.array([plain_vector(text or "", 256) for text in ODD_TEXTS])
    for piece in (languages.PIECE, 40, 1):
        monkeypatch.setattr(languages, "PIECE", piece)
        np.testing.assert_allclose(languages.text_vectors(column, 256), want, atol=1e-5)


def test_languages_of_held_out_documents(spark, sf001):
    truth = jobs.read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf001)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = found.join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 200 and all(0 <= row["score"] <= 1 for row in rows)
    assert sum(row["lang_pred"] == row["lang"] for row in rows) > 0.97 * len(rows)


def test_languages_of_unusual_rows(spark):
    schema = "text string, lang string, score string"
    rows = [("the cat sat on the mat", "en", "x"), ("le chat est sur le tapis", "fr", "x"), ("le chat", None, None), ("12", "de", None), (None, "es", None)]
    examples = spark.createDataFrame(rows, schema)
    profiles = languages.learn_profiles(examples)
    assert profiles.languages == ["en", "fr"]
    docs = spark.createDataFrame([("the mat", "en", "x"), ("sur le tapis", "fr", "x"), (None, None, None), ("", "", ""), ("3 + 4", "", "")], schema)
    found = languages.add_languages(docs, profiles)
    assert found.columns == ["text", "lang", "lang_pred", "score"]
    assert [row["lang_pred"] for row in found.collect()] == ["en", "fr", "und", "und", "und"]
    nothing = languages.learn_profiles(examples.limit(0))
    assert [tuple(row)[2:] for row in languages.add_languages(docs, nothing).collect()] == [("und", 0.0)] * 5
    assert languages.add_languages(docs.limit(0), profiles).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    rows = []
    for item_id, text in set(items):
        scored = []
        for doc_id, c in counts:
            score = 0
            for term in set(terms_of(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * (10 + 90 * c.total() * n // total)))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_ranking_of_all_documents(spark, sf0001):
    docs = [tuple(row) for row in jobs.read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    items = [tuple(row) for row in jobs.read_table(spark, sf0001, "benchmark").select("item_id", "text").collect()]
    found = jobs.benchmark_ranking(spark, sf0001)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 10)


def test_ranking_of_unusual_rows(spark):
    docs = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(50, "a b c"), (51, "A b c"), (52, "a b c"), (52, "a b c"), (None, "a b c"), (60, "b c d d")]
    items = [(1, "a b c"), (1, "a b c"), (1, "d"), (2, "b c a d"), (3, None), (4, "?"), (5, "missing"), (6, "İstanbul café 日本語のテキスト"), (7, "a b c e")]
    doc_table, item_table = spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "id long, text string")
    for block_terms in (ranking.BLOCK_TERMS, 1):
        found = ranking.best_documents(doc_table, item_table, k=3, block_terms=block_terms)
        assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 3)
    assert ranking.best_documents(doc_table.limit(0), item_table).count() == 0
    assert ranking.best_documents(doc_table, item_table.limit(0)).count() == 0


def test_shared_sums_give_each_query_all_of_its_terms_once():
    rng = np.random.default_rng(1)
    queries = [sorted(set(rng.zipf(1.3, 30) % 40)) for _ in range(60)]
    sharing = ranking.share_sums([[int(t) for t in q] for q in queries], 40)
    made = [[i] for i in range(40)]
    for x, y in sharing.sums:
        made.append(made[x] + made[y])
    assert [sorted(t for part in parts for t in made[part]) for parts in sharing.parts] == queries
    assert len(sharing.sums) + sum(map(len, sharing.parts)) < 0.7 * sum(map(len, queries))


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_links(docs: list[tuple], byte_file: str, piece_file: str) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    bytes_a = token_links.byte_level_tokens(byte_file)
    rows, pairs = [], []
    for doc_id, text in docs:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        side_a = [bytes_a[i] for i in a]
        side_b = [token_links.piece_bytes(second.id_to_piece(i)) for i in b]
        if not a or b"".join(side_a) != f" {text}".encode() or b"".join(side_b) != f" {text}".encode():
            rows.append((doc_id, 0, 0, 0, ""))
            pairs.append(Counter())
            continue
        groups, i, j, at_a, at_b, group = [], 0, 0, 0, 0, ([], [])
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                group[0].append(a[i])
                at_a += len(side_a[i])
                i += 1
            else:
                group[1].append(b[j])
                at_b += len(side_b[j])
                j += 1
            if at_a == at_b:
                groups.append(group)
                group = ([], [])
        pairs.append(Counter((x, y) for xs, ys in groups for x in xs for y in ys))
        text = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in groups)
        rows.append((doc_id, len(a), len(b), len(groups), hashlib.sha256(text.encode()).hexdigest()))
    count = Counter(pair for found in pairs for pair in found)
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return sorted(
        (*row[:4], found.total(), sum(t for p, t in found.items() if count[p] == most[p[0]]), sum(t * count[p] for p, t in found.items()), row[4])
        for row, found in zip(rows, pairs)
    )


def test_token_links_of_all_documents(spark, sf0001, tokenizer_files):
    docs = [tuple(row) for row in jobs.read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    found = jobs.tokenizer_links(spark, sf0001)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_links(docs, *tokenizer_files)


def test_token_links_of_unusual_rows(spark, tokenizer_files):
    # Made-up texts of random signs from several scripts.
    rng = np.random.default_rng(2)
    signs = list("aeiou the THE 'sx19  \n\t.,-_/é日本ßяж🎉▁ ‍<>|")
    texts = ODD_TEXTS + ["".join(rng.choice(signs, rng.integers(1, 60))) for _ in range(400)] + ["again and again"] * 3
    docs = list(enumerate(texts))
    table = spark.createDataFrame(docs, "id long, text string")
    want = plain_links(docs, *tokenizer_files)
    for share_pairs in (token_links.SHARE_PAIRS, 500):
        assert sorted(map(tuple, token_links.link_tokens(table, *tokenizer_files, share_pairs).select(
            "id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect())) == want
    assert token_links.link_tokens(table.limit(0), *tokenizer_files).count() == 0
    assert token_links.link_tokens(table.select(F.lit(None).alias("id"), "text").limit(1), *tokenizer_files).first()["id"] is None
