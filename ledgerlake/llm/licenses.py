"""Recognise licences by their sentences.

A text is cut into sentences; each is normalised and looked up among the known
licence sentences.  Signs that make lines a comment are taken as spaces, so notices in
source files read like others.  The identifiers found, in text order, are then matched against
the licence rules, which are ordered identifier sequences; where several rules
begin at one sentence, the longest wins.  Other sentences may stand between.

Defined results for unusual rows: null and empty texts state no licence; each
statement of a repeated licence is returned, and so is each repeated row; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.license_texts import NOTICES, RULES, SENTENCE_ENDINGS, SENTENCES, SHORT_NAMES, SIGNAL_WORDS

SENTENCE_END = re.compile(r"(?<=[.!?;:])\s+|\n\s*\n|\n(?=\s*(?:[*#-]|\d+\.)\s)")
COMMENT_SIGNS = re.compile(r"^[ \t]*(?:/\*+|\*+/|<!--|//+!?|\*+|#+|--+|;+|%+|\"+|'+|(?:dnl|rem)\b)|(?:\*+/|-->)[ \t]*$", re.IGNORECASE | re.MULTILINE)
NUMBER = re.compile(r"\d+(?:\.\d+)*")


def normalize(sentence: str) -> str:
    """Lower case, numbers as ``#``, other signs as spaces."""
    return " ".join(re.sub(r"[^\w#]+|_", " ", NUMBER.sub("#", sentence.lower().replace("https:", "http:"))).split())


def notice_rules() -> tuple[dict[str, str], list[tuple[str, tuple[str, ...]]]]:
    """Identifier of each known sentence, and all rules, notices included."""
    identifiers = {sentence: name for name, sentence in SENTENCES.items()} | {name: name for name in SHORT_NAMES}
    rules = list(RULES)
    for license_name, notice in NOTICES:
        sentences = [normalize(part) for part in SENTENCE_END.split(notice)]
        # A number alone may be any list item's.
        names = tuple(identifiers.setdefault(part, part) for part in sentences if part not in ("", "#"))
        rules.append((license_name, names))
    return identifiers, list(dict.fromkeys(rules))


IDENTIFIERS, ALL_RULES = notice_rules()
LONGEST = max(len(sentence.split()) for sentence in IDENTIFIERS)


def identify(sentence: str) -> str | None:
    """Identifier of a normalised sentence, if it is known."""
    endings = (name for name, known in SENTENCE_ENDINGS.items() if sentence.endswith(known))
    return IDENTIFIERS.get(sentence) or next(endings, None)


def sentence_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each sentence."""
    start = 0
    for end in SENTENCE_END.finditer(text):
        yield start, end.start()
        start = end.end()
    yield start, len(text)


def sentence_parts(sentence: str) -> Iterator[tuple[int, str]]:
    """The sentence, what is left of it without its first lines, such as a heading
    or a copyright line, and each line alone; each with its start."""
    yield 0, sentence
    lines, start = [], 0
    for line in sentence.split("\n"):
        lines.append((start, line))
        start += len(line) + 1
    if len(lines) > 1:
        yield from lines
        words = 0
        for start, line in reversed(lines):
            words += len(line.split())
            if words > 2 * LONGEST:
                break
            yield start, sentence[start:]


def known_sentences(text: str) -> list[tuple[str, int, str | None]]:
    """Identifier, sentence number and version number of each licence sentence."""
    starts = [start for start, _ in sentence_spans(text)]
    plain = COMMENT_SIGNS.sub(lambda signs: " " * len(signs[0]), text)
    found: dict[int, tuple[str, int, str | None]] = {}
    for view in dict.fromkeys((text, plain)):
        for start, end in sentence_spans(view):
            for offset, part in sentence_parts(view[start:end]):
                if name := identify(normalize(part)):
                    # Both views have the same places, but for signs before the first word.
                    place = start + offset + re.search(r"\w", part).start()
                    numbers = NUMBER.findall(part)
                    found[place] = (name, bisect_right(starts, place) - 1, numbers[-1] if numbers else None)
                    break
    return [found[place] for place in sorted(found)]


def match_rules(found: list[tuple[str, int, str | None]]) -> Iterator[tuple[str, str | None, int, int]]:
    """Licence, version, first sentence and number of sentences of each match."""
    at, names = 0, [name for name, _, _ in found]
    while at < len(found):
        fitting = [rule for rule in ALL_RULES if tuple(names[at : at + len(rule[1])]) == rule[1]]
        if not fitting:
            at += 1
            continue
        license_name, sentences = max(fitting, key=lambda rule: len(rule[1]))
        version = next((number for _, _, number in found[at : at + len(sentences)] if number), None)
        if "#" in license_name:
            license_name, version = license_name.replace("#", version), None
        yield license_name, version, found[at][1], len(sentences)
        at += len(sentences)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per licence statement of ``docs`` (id, text): id, license, version
    (null if none is named), sentence (from 0) and n_sentences."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *match) for key, text in zip(batch["id"], batch["text"]) for match in match_rules(known_sentences(text))]
            yield pd.DataFrame(rows, columns=["id", "license", "version", "sentence", "n_sentences"])

    return (
        docs.where(F.col("text").rlike(SIGNAL_WORDS)).select("id", "text")
        .mapInPandas(run, "id long, license string, version string, sentence int, n_sentences int")
    )
