"""What the ready-to-run jobs and the corpus pipeline return, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ledgerlake.llm import jobs, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def token_rows(texts: dict) -> dict:
    """Start, number and checksum of each document's token ids."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows, start = {}, 0
    for key in sorted(texts):
        ids = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        rows[key] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return rows


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r["doc_id"]: r["text"] for r in jobs.read_table(spark, sf0001, "documents").collect()}


def test_quality_scores(spark, sf0001, texts):
    found = jobs.quality_scores(spark, sf0001)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["held_out"] == held_out(r["doc_id"]) and 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7)


def test_token_digests(spark, sf0001, texts):
    found = jobs.token_digests(spark, sf0001)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == token_rows(texts)


def test_repeated_passages(spark, sf0001, texts):
    first, want = {}, {}
    for key in sorted(texts):
        words = WORD.findall(texts[key] or "")
        keep = [True] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), key) < key:
                keep[at : at + 13] = [False] * 13
        kept = " ".join(w for w, k in zip(words, keep) if k)
        want[key] = (len(words), keep.count(False), hashlib.sha256(kept.encode()).hexdigest())
    found = jobs.repeated_passages(spark, sf0001)
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want


def test_source_mix(spark, sf0001, texts):
    sources = {r["doc_id"]: r["source"] for r in jobs.read_table(spark, sf0001, "documents").collect()}
    sizes = {key: len(WORD.findall(text or "")) for key, text in texts.items()}
    of_source = Counter()
    for key, size in sizes.items():
        of_source[sources[key]] += size
    names = sorted(of_source, key=lambda s: (s is None, s))
    weights, targets, left = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, sum(sizes.values())
    while True:  # sources at their limit leave the rest to the others
        free = [s for s in names if s not in targets]
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = [s for s in free if share[s] > 3 * of_source[s]]
        if not full:
            break
        for s in full:
            targets[s] = 3 * of_source[s]
            left -= targets[s]
    targets |= share
    found = jobs.source_mix(spark, sf0001).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    taken = Counter()
    for r in found:
        source = sources[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (sizes[r["doc_id"]], of_source[source])
        assert r["target"] == pytest.approx(targets[source]) and 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(sizes.values())
    assert sorted(map(tuple, found)) == sorted(map(tuple, jobs.source_mix(spark, sf0001).collect()))


def plain_verdict(url: str | None, rules: list[tuple], default: str) -> tuple:
    host, path = "", ""
    if "://" in (url or ""):
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [
        (len(h + p), len(p), h + p, verdict) for h, p, verdict in rules if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


def test_url_verdicts(spark, sf0001):
    found = jobs.url_verdicts(spark, sf0001)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    urls = {r["page_id"]: r["url"] for r in jobs.read_table(spark, sf0001, "pages").collect()}
    rules = list(jobs.URL_RULES)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {k: plain_verdict(u, rules, "allow") for k, u in urls.items()}


@pytest.mark.parametrize("rows_per_sweep", [3, 50, 500_000])
def test_busy_sites_take_several_sweeps(spark, monkeypatch, rows_per_sweep):
    # Made-up hosts, one of them with most of the URLs, and random nested rules.
    monkeypatch.setattr(url_rules, "ROWS_PER_SWEEP", rows_per_sweep)
    r = random.Random(4)
    path = lambda most: "/" + "".join(r.choice("ab/") for _ in range(r.randint(0, most)))
    hosts = ["x.org"] * 6 + ["a.x.org", "b.a.x.org", "y.com", "ax.org"]
    rules = {(h, p): (h, p, r.choice(["allow", "block"])) for h, p in [(r.choice([*hosts, "org"]), path(4)) for _ in range(40)]}
    urls = [f"http://{r.choice(hosts)}{path(7)}" for _ in range(400)] + [None, "x.org/a"]
    found = url_rules.judge_urls(
        spark.createDataFrame([(u,) for u in urls], "url string"),
        spark.createDataFrame(list(rules.values()), "host string, path string, verdict string"),
    )
    want = {u: plain_verdict(u, list(rules.values()), "allow") for u in urls}
    got = found.select("url", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(urls) and {row[0]: tuple(row)[1:] for row in got} == want


def prose(r: random.Random, words: int) -> str:
    return " ".join(r.choice(["river", "stone", "garden", "letter", "winter", "story"]) + r.choice("abcdefghijklmnop") for _ in range(words))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Made-up documents: 0 to 89 are sound, 100 to 149 poor, 200 to 209 near copies of the
    first ten, 300 to 304 hold a benchmark passage."""
    r = random.Random(8)
    passage = "which of these rivers carries the most water to the northern sea in an ordinary spring"
    texts = {i: prose(r, 60) for i in range(90)}
    texts |= {i: "BUY!! NOW!! " + prose(r, 40).upper().replace(" ", "!! ") for i in range(100, 150)}
    texts |= {200 + i: texts[i] + " end" for i in range(10)}
    texts |= {300 + i: f"{prose(r, 40)} {passage} {prose(r, 40)}" for i in range(5)}
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, "en", "web" if i % 2 else "books", len(text)) for i, text in texts.items()]
    labels = [(i, int(not 100 <= i < 150), 0) for i in texts if i % 5]
    for name, data, schema in (
        ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, passage)], "item_id long, text string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), texts


def test_each_stage_takes_effect(spark, corpus_dir):
    folder, texts = corpus_dir
    docs = jobs.read_table(spark, folder, "documents")
    columns = docs.columns
    left = set(texts)
    gone = [set(range(100, 150)), None, set(range(300, 305))]
    for (_, stage), drops in zip(corpus_pipeline.STAGES, gone):
        docs = jobs.stored(stage(spark, docs, folder), "stage")
        kept = {row["doc_id"] for row in docs.collect()}
        assert docs.columns == columns
        if drops is None:  # one document of each pair of near copies stays
            assert all(len({i, 200 + i} & kept) == 1 for i in range(10))
            left = {i for i in left if i % 200 >= 10 or i >= 300} | {i for i in kept if i % 200 < 10}
        else:
            left -= drops
        assert kept == left


def test_pipeline_writes_the_tokens_of_what_it_keeps(spark, corpus_dir):
    folder, texts = corpus_dir
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    kept = {r["doc_id"] for r in rows}
    assert kept and not kept & {*range(100, 150), *range(300, 305)}
    assert not any({i, 200 + i} <= kept for i in range(10))
    alone = {key: token_rows({key: texts[key]})[key] for key in kept}
    start = 0
    for r in rows:
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, *alone[r["doc_id"]][1:])
        start += r["n_tokens"]
