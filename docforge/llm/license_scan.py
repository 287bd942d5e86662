"""License scan: templates with optional and replaceable regions, compiled to token automata.

A template becomes a nondeterministic automaton over words: a mandatory word is one
transition, an optional region also has a way around it, and a replaceable region takes any
words up to its limit.  A text is accepted where the automaton reaches its end, so all
mandatory wording has to match exactly.  The longest run of mandatory words is looked for
first; the automaton starts only near its places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.license_templates import DENIALS, PHRASES, TEMPLATES
from docforge.sources.tables import table

#: Letters A-Z lower-cased, digits and all non-ASCII bytes as they are, all else a space.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

DENIED = frozenset(word.encode() for word in DENIALS)

SCAN = "struct<n_words: bigint, phrases: array<struct<label: string, word: bigint>>, notices: array<struct<label: string, word: bigint, words: bigint>>>"


class Notice(NamedTuple):
    label: str
    word: int
    words: int


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORDS).split()


class Automaton:
    """A compiled template.  State i reads ``steps[i]``: a word, or None for any word."""

    def __init__(self, label: str, template: str):
        self.label = label
        self.steps: list[bytes | None] = []
        self.skips: list[tuple[int, int]] = []
        opened: list[int] = []
        runs: list[tuple[int, list[bytes]]] = [(0, [])]
        for mark, size, plain in re.findall(r"<<(optional|end|any (\d+))>>|((?:(?!<<).)+)", template, re.S):
            if mark == "optional":
                opened.append(len(self.steps))
            elif mark == "end":
                self.skips.append((opened.pop(), len(self.steps)))
            elif mark:
                for left in range(int(size)):
                    self.skips.append((len(self.steps), len(self.steps) + int(size) - left))
                    self.steps.append(None)
            else:
                words = words_of(plain)
                if not opened and words:
                    if runs[-1][0] + len(runs[-1][1]) != len(self.steps):
                        runs.append((len(self.steps), []))
                    runs[-1][1].extend(words)
                self.steps.extend(words)
        self.before, anchor = max(runs, key=lambda r: len(r[1]))
        if not anchor:
            raise ValueError(f"template for {label} has no mandatory word")
        self.anchor = b" " + b" ".join(anchor) + b" "

    def _reach(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            at = waiting.pop()
            for start, stop in self.skips:
                if start == at and stop not in states:
                    states.add(stop)
                    waiting.append(stop)
        return states

    def longest(self, words: list[bytes], start: int) -> int:
        """Words of the longest accepted text from ``start``; 0 if none is accepted."""
        states, best = self._reach({0}), 0
        for n, word in enumerate(words[start : start + len(self.steps)], 1):
            states = self._reach({s + 1 for s in states if s < len(self.steps) and self.steps[s] in (None, word)})
            if not states:
                break
            if len(self.steps) in states:
                best = n
        return best


def _places(joined: bytes, phrase: bytes) -> list[int]:
    """Numbers of the words at which a phrase, with a space on both sides, begins."""
    found, word, counted, at = [], 0, 0, joined.find(phrase)
    while at >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        found.append(word)
        at = joined.find(phrase, at + 1)
    return found


def scan(text: str | None, phrases: dict[str, str], templates: list[Automaton]) -> dict:
    """Number of words, places of the phrases, and accepted notices of a text."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    named = [{"label": label, "word": at} for phrase, label in phrases.items()
             for at in _places(joined, b" " + phrase.encode() + b" ")]
    notices = set()
    for template in templates:
        for at in _places(joined, template.anchor):
            # The earliest start takes in the optional words before the anchor.
            for start in range(max(0, at - template.before), at + 1):
                if n := template.longest(words, start):
                    if start + n > at and DENIED.isdisjoint(words[max(0, start - 2):start]):
                        notices.add(Notice(template.label, start, n))
                        break
    # "CC BY-NC" also holds "CC BY": where notices overlap, the longest is meant.
    apart: list[Notice] = []
    for notice in sorted(notices, key=lambda x: (-x.words, x.word, x.label)):
        if all(notice.word >= x.word + x.words or x.word >= notice.word + notice.words for x in apart):
            apart.append(notice)
    apart.sort(key=lambda x: x.word)
    return {"n_words": len(words), "phrases": named, "notices": [x._asdict() for x in apart]}


def license_matches(text: Column, phrases: dict[str, str] = PHRASES,
                    templates: tuple[tuple[str, str], ...] = TEMPLATES) -> Column:
    """``struct<n_words, phrases, notices>`` of each whole text; a null text has no words.

    A notice that is denied ("not licensed under ...") does not count.  Every row is judged by
    itself; repeated rows get equal results, and an empty table stays empty.
    """
    @F.pandas_udf(SCAN)
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compiled = [Automaton(label, template) for label, template in templates]
        for texts in batches:
            yield pd.DataFrame([scan(x, phrases, compiled) for x in texts], columns=["n_words", "phrases", "notices"])

    return matches(text)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For every document, where it names a license and which licenses it is under.

    ``score`` is 1 where a whole notice was accepted, 0.5 where a license is only named, else 0.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    found = docs.select("doc_id", license_matches(F.col("text")).alias("m"))
    base, all_labels = F.col("m.phrases.label"), F.concat("m.phrases.label", "m.notices.label")
    comma = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    score = F.when(F.size("m.notices") > 0, 1.0).when(F.size("m.phrases") > 0, 0.5).otherwise(0.0)
    return found.select(
        "doc_id", "m.n_words", F.size("m.phrases").cast("bigint").alias("n_base"),
        F.array_min("m.phrases.word").alias("first_word"), F.array_max("m.phrases.word").alias("last_word"),
        comma(base).alias("base_labels"), comma(all_labels).alias("labels"), score.alias("score"), "m.notices")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses of every document."""
    return scan_licenses(table(spark, base_dir, "documents"))
