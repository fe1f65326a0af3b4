"""Passages with random edits and blanks, hidden page parts, and vectors of one direction,
against brute force on made-up rows."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa

from ledgerlake.llm import decontamination, html_text, neighbours

WORDS = "which river town holds the old stone bridge that people cross each spring before market day begins".split()


def fewest_edits(text: str, passage: str) -> int:
    """Edits between a passage and the nearest part of a text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        next_row = [i]
        for j, other in enumerate(text, 1):
            next_row.append(min(row[j - 1] + (letter != other), row[j] + 1, next_row[-1] + 1))
        row = next_row
    return min(row)


def test_passages_within_their_budget_are_found():
    r = random.Random(4)
    items = [" ".join(r.choice(WORDS) for _ in range(r.randint(6, 16))) for _ in range(8)]
    items += [f"the {'_' * 30} is an old {'_' * 25} in which people live", "fill in: " + "_ " * 20 + "and then go on to the next page"]
    texts = []
    for k in range(90):
        letters = list(r.choice(items))
        for _ in range(r.randint(0, 6)):
            at = r.randrange(len(letters))
            letters[at : at + 1] = r.choice([[], ["q"], [letters[at], "z"]])
        texts.append(" ".join(r.choice(WORDS) for _ in range(r.randint(0, 9))) + " " + "".join(letters) + " " + "_" * r.choice([0, 60]))
    index = decontamination.build_index(list(enumerate(items)))
    budget = {items.index(bytes(text).decode()): int(k) for text, k in zip(index.texts, index.edits)}
    assert budget.keys() == set(range(len(items))) and max(budget.values()) >= 3
    found = {(row, item) for row, item, _, _ in decontamination.search_column(pa.array(texts), index)}
    joined = [" ".join(text.split()) for text in texts]
    assert found == {(i, j) for i, text in enumerate(joined) for j, item in enumerate(items) if fewest_edits(text, item) <= budget[j]}


def test_long_blanks_meet_many_questions_quickly():
    questions = [(i, f"question {i}: the {'_' * 40} of {i * 7919} is {'. ' * 15} in town {i}") for i in range(10_000)]
    index = decontamination.build_index([*questions, (-1, "_" * 80), (-2, "- " * 40)])
    assert not {-1, -2} & set(index.ids)
    start = time.monotonic()
    text = "_" * 100_000 + " " + questions[77][1] + " " + ". " * 50_000
    assert [(item, edits) for _, item, _, edits in decontamination.search_column(pa.array([text]), index) if not edits] == [(77, 0)]
    assert time.monotonic() - start < 20


def test_only_hidden_elements_are_hidden():
    shown = ["<p title='the hidden gem of town'>", "<div data-note='a hidden thing'>", "<p style='overflow:hidden; x: hidden !important'>", "<p data-class='ad'>"]
    hidden = ["<p hidden>", "<p class=x hidden=''>", "<div aria-hidden='true'>", "<p style='color:red; DISPLAY : none'>"]
    page = "".join(f"{tag}shown {i}</p></div>" for i, tag in enumerate(shown)) + "".join(f"{tag}not</p></div>" for tag in hidden)
    assert html_text.text_lines(page)[0] == [f"shown {i}" for i in range(len(shown))]


def test_a_sentence_of_two_pages_is_no_template():
    quote = "<p>The same sentence stands in two of the pages.</p>"
    bodies = ["<p>One thing happened in the north.</p>", quote + "<p>Then came the rain and the flood.</p>", quote + "<p>Nobody was there to see it all.</p>", "<p>Last of all the sun came out.</p>"]
    pages = [html_text.Page(n, None, "h", f"/{n}", *html_text.text_lines("<div>Daily News</div>" + body)) for n, body in enumerate(bodies)]
    texts = [text for _, _, text in html_text.page_texts(pages)]
    assert all("Daily News" not in text for text in texts)
    assert [text.count("The same sentence") for text in texts] == [0, 1, 1, 0]


def test_vectors_of_one_direction(spark):
    rng = np.random.default_rng(3)
    one = rng.normal(size=12)
    vectors = np.array([one * scale for scale in rng.uniform(0.1, 9, 60)] + list(rng.normal(size=(40, 12))))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = neighbours.nearest(table, table.where("id % 50 = 0"), k=5).collect()
    for query in (0, 50):
        score = (vectors * vectors[query]).sum(1) / (np.sqrt((vectors**2).sum(1)) * np.sqrt((vectors[query] ** 2).sum()))
        score[query] = -2
        want = np.lexsort((np.arange(100), -score))[:5]
        got = sorted((r["rank"], r["id"], r["score"]) for r in found if r["query_id"] == query)
        assert got == [(rank, i, score[i]) for rank, i in enumerate(want.tolist(), 1)]


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""


def test_licences_with_names_and_short_forms():
    from ledgerlake.llm import licenses

    ending = "endorse or promote products derived from this software without specific prior written permission."
    cases = {
        BSD: ("BSD-2-Clause", None),
        BSD + f" 3. Neither the name of Example Inc. nor the names of its contributors may be used to {ending}": ("BSD-3-Clause", None),
        BSD + f" 3. The name of the author may not be used to {ending}": ("BSD-3-Clause", None),
        "// SPDX-License-Identifier: MIT\nint main() {}": ("MIT", None),
        "# SPDX-License-Identifier: Apache-2.0\nimport os": ("Apache", "2.0"),
        "/* SPDX-License-Identifier: GPL-3.0-or-later */": ("GPL", "3.0"),
        "SPDX-License-Identifier: BSD-3-Clause": ("BSD-3-Clause", None),
        "This is free and unencumbered software released into the public domain.": ("Unlicense", None),
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License.": ("CC-BY-SA", "4.0"),
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, "
        "Version 1.3 or any later version published by the Free Software Foundation; with no Invariant Sections.": ("GFDL", "1.3"),
        "The MIT is a school. Apache 2.0 came out. BSD 3 clause": None,
    }
    for text, want in cases.items():
        found = [match[:2] for match in licenses.match_rules(licenses.known_sentences(text))]
        assert found == ([want] if want else []), text
