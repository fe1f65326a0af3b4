"""Document operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from ledgerlake.llm import decontamination, licenses, mixing, near_copies, quality, rans, repeated_text, token_files

SCHEMA = "doc_id long, text string, source string, copies int, score double"


def sentence(random, words):
    return " ".join(random.choice(["alpha", "beta", "gamma", "delta", "kappa", "sigma", "omega", "É"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, null, empty and long ones."""
    r = random.Random(5)
    texts = [sentence(r, r.randint(1, 90)) for _ in range(60)]
    texts += [texts[3], texts[3].upper(), texts[5] + " tail", "lead " + texts[7], None, "", " \n\t ", "one", "one", sentence(r, 9000)]
    texts += [texts[9] + " " + sentence(r, 20), sentence(r, 20) + " " + texts[9]]
    return [(i, text, [None, "a", "b"][i % 3], 7, 0.5) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def keyed(docs):
    return docs.selectExpr("doc_id id", "text")


def test_repeated_windows(docs, rows, monkeypatch):
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", 4096)
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 16384)
    first, want = {}, {}
    for key, text, *_ in rows:
        words = (text or "").split()
        keep = [True] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), key) < key:
                keep[at : at + 13] = [False] * 13
        want[key] = (" ".join(w for w, k in zip(words, keep) if k), len(words), keep.count(False))
    got = repeated_text.remove_repeats(keyed(docs)).collect()
    assert {r["id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == want
    assert repeated_text.remove_repeats(keyed(docs.limit(0))).count() == 0


def test_near_copy_components(docs, rows):
    sets = {}
    for key, text, *_ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[key] = {tuple(words[at : at + 4]) for at in range(max(1, len(words) - 3))} if words else set()
    label = {key: key for key in sets}
    for _ in sets:  # labels settle after at most one pass for each row
        before = dict(label)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
        if label == before:
            break
    got = near_copies.link_near_copies(keyed(docs), 4, 85).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(sets[k]), label[k]) for k in sets}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{n}" for n in range(40))
    docs = spark.createDataFrame([(2, text, "x", 1, 0.1), (1, text, "y", 1, 0.2), (1, text, "y", 1, 0.2), (3, None, None, None, None), (None, text, "z", 1, 0.3)], SCHEMA)
    alone = text.replace("word", "term")
    docs = docs.union(spark.createDataFrame([(None, alone, "z", 1, 0.3), (None, alone.upper(), "z", 1, 0.3), (None, " ", "z", 1, 0.3), (None, None, "z", 1, 0.3)], SCHEMA))
    kept = near_copies.keep_one_each(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r["doc_id"] for r in rows if r["doc_id"] is not None) == [1, 3]
    assert sorted((r["text"] or "").lower() for r in rows if r["doc_id"] is None) == ["", " ", alone]


def test_mix_reaches_targets(docs, rows):
    mixed = mixing.mix_documents(docs.where("doc_id != 69"))
    assert mixed.columns == docs.columns
    sizes = {key: len((text or "").split()) for key, text, *_ in rows if key != 69}
    taken = [(r["source"], r["doc_id"]) for r in mixed.collect()]
    assert max(taken.count(x) for x in set(taken)) <= 3
    total = sum(sizes.values())
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        words = sum(sizes[key] for name, key in taken if name == source)
        assert words == pytest.approx(total * weight / 6, rel=0.05)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("key", [None, 5])
def test_mix_reaches_targets_with_repeated_rows(spark, key):
    rows = [(key, "one two three", "a", 1, 0.1)] * 100 + [(n, "one two three", "b", 1, 0.1) for n in range(100, 200)]
    taken = [r["source"] for r in mixing.mix_documents(spark.createDataFrame(rows, SCHEMA), weights=(1, 2)).collect()]
    assert abs(taken.count("a") - 200 / 3) <= 1 and abs(taken.count("b") - 400 / 3) <= 1


def test_benchmark_passages(spark):
    passage = "The quick brown fox jumps over the lazy dog while nine tall zebras watch it from afar"
    edited = passage.replace("quick", "quack").replace("tall ", "")[:-1]
    texts = ["x " + passage + " y", passage.upper().replace(" ", " \n "), edited, passage[:40], None, "", "é " * 50 + passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    benchmark = spark.createDataFrame([(7, passage), (8, passage), (9, None), (10, "short")], "item_id long, text string")
    found = {r["id"]: (r["item_id"], r["start"], r["edits"]) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {0: (7, 2, 0), 1: (7, 0, 0), 6: (7, 100, 0)}
    once = spark.createDataFrame([(0, passage.replace("quick", "quack"))], "id long, text string")
    assert [r["edits"] for r in decontamination.benchmark_matches(once, benchmark).collect()] == [1]
    assert decontamination.without_benchmark(docs, benchmark).count() == 4


def test_license_rules():
    text = "Released under the MIT License. Other text.\nLicensed under the Apache License, Version 2.0.\nYou may not use."
    assert list(licenses.match_rules(licenses.known_sentences(text))) == [("MIT", None, 0, 1), ("Apache", "2.0", 2, 1)]
    bsd = ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]
    assert [m[0] for m in licenses.match_rules([(name, n, None) for n, name in enumerate(bsd)])] == ["BSD-3-Clause"]
    assert [m[0] for m in licenses.match_rules([(name, n, None) for n, name in enumerate(bsd[:3])])] == ["BSD-2-Clause"]


GNU_NOTICE = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {} for more details."""
NOTICES = {
    ("Apache", "2.0"): """Copyright 2020 A. Name
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    https://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    ("GPL", "3"): GNU_NOTICE.format("program", ":", "General Public License", ",", "3", "General Public License"),
    ("GPL", "2"): GNU_NOTICE.format("program", ";", "General Public License", ";", "2", "General Public License"),
    ("LGPL", "2.1"): GNU_NOTICE.format("library", ";", "Lesser General Public License", ";", "2.1", "Lesser General Public License"),
    ("AGPL", "3"): GNU_NOTICE.format("program", ":", "Affero General Public License", ",", "3", "Affero General Public License"),
    ("MPL", "2.0"): """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ("CC-BY-SA", "4.0"): """This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.
To view a copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/.""",
}


@pytest.mark.parametrize("stated", NOTICES)
@pytest.mark.parametrize("sign", ["", "# ", " * ", "// "])
def test_standard_notices(stated, sign):
    text = "\n".join((sign + line).rstrip() for line in NOTICES[stated].split("\n"))
    text = f"/*\n{text}\n */\nint x;" if sign == " * " else text
    matches = list(licenses.match_rules(licenses.known_sentences(text)))
    assert [match[:2] for match in matches] == [stated]
    if stated[0] == "Apache":
        assert matches[0][3] == 6


def test_quality_learns_and_keeps_columns(spark):
    r = random.Random(1)
    rows = [(i, sentence(r, 30) if i % 2 else sentence(r, 30).upper().replace(" ", "!! "), None, 1, 9.0) for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(60, None)], "id long, label int")
    weights = quality.train(keyed(docs), labels)
    scores = {x["doc_id"]: x["score"] for x in quality.add_scores(docs, weights).collect()}
    assert len(scores) == 81 and all((scores[i] > 0.5) == bool(i % 2) for i in range(60, 80))
    kept = quality.keep_good(docs.where("doc_id < 80"), weights, 0.5)
    assert {(x["doc_id"] % 2, x["score"]) for x in kept.collect()} == {(1, 9.0)}


def test_entropy_coding_round_trip():
    r = np.random.default_rng(0)
    for count in (1, 300, 70_000):
        ids = np.minimum(r.zipf(1.3, count), 5000).astype(np.uint32)
        table = rans.coding_table(rans.scaled_frequencies(np.bincount(ids)))
        assert (rans.decode(*rans.encode(ids, table), count, table) == ids).all()


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    more = [(100, "Don't x'!! (a) 3.5% <|endoftext|>!"), (101, "naïve… “quote”!")]
    token_files.write_tokens(keyed(docs).union(spark.createDataFrame(more, "id long, text string")), str(tmp_path / "t"), file, 2)
    got = {r["id"]: r for r in token_files.read_tokens(spark, str(tmp_path / "t")).collect()}
    start, tokenizer = 0, Tokenizer.from_file(file)
    for key, text in [(r[0], r[1]) for r in rows] + more:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[key]["start"], got[key]["n_tokens"], zlib.crc32(got[key]["tokens"])) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_near_copies_around_the_threshold(spark, monkeypatch):
    """A large group of made-up texts, most of whose pairs are just too different."""
    r = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(f"x{r.random()}" if r.random() < k % 9 / 200 else w for w in base) for k in range(260)]
    sets = [{tuple(t.split()[i : i + 4]) for i in range(117)} for t in texts]
    component = list(range(len(texts)))
    links = 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                links += 1
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    assert links < len(texts) ** 2 / 5 and 10 < len(set(component)) < 200
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for block in (near_copies.BLOCK_ROWS, 50):
        monkeypatch.setattr(near_copies, "BLOCK_ROWS", block)
        found = {row["id"]: row["component_id"] for row in near_copies.link_near_copies(docs, 4, 85).collect()}
        assert [found[i] for i in range(len(texts))] == component


def test_one_near_copy_stays_with_its_columns(spark):
    # Made-up rows whose column names are those that the operator uses itself.
    text = "one two three four five six seven"
    rows = [(1, text, "a", 5, 1), (2, text.upper(), "b", 6, 2), (None, text, "c", 7, 3), (None, None, "d", 8, 4), (None, "", "e", 9, 5), (3, "other words here", "f", 10, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, id long, _key long")
    assert sorted(map(str, near_copies.keep_one_each(docs).collect())) == sorted(map(str, spark.createDataFrame([rows[i] for i in (0, 3, 4, 5)], docs.schema).collect()))
    assert near_copies.keep_one_each(docs.limit(0)).count() == 0
