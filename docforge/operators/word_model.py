"""Put back the spaces that a text has lost.

Words and their frequencies are learned from texts that still have spaces.  The most probable way to
cut a run of letters into words is the best path through a lattice of all known words; what no known
word covers becomes a word of its own, at a cost for each letter.  Such words that recur in the run-on
texts are then learned as well, and the frequencies are counted anew over the best paths (Viterbi
training, the expectation-maximisation of such models).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docforge.functions.text import tokenize_unicode
from docforge.runtime import widen

#: Words that travel with the tasks, the most frequent ones; the others are cut out as unknown words.
MOST_WORDS = 1_000_000

#: Cost of an unknown word, and of each of its letters, in nats.
UNKNOWN, LETTER = 3.0, 2.6

#: Letters of a word by which the longest one is known.
BEGINNING = 3

#: Times that a word must be cut out of run-on texts to be learned from them.
LEAST_COUNT = 5


@dataclass
class WordModel:
    counts: dict[str, int]

    def __post_init__(self):
        total = math.log(max(2, sum(self.counts.values())))
        self.costs = {word: total - math.log(n) for word, n in self.counts.items()}
        #: The longest word that begins with the same letters, so that few stretches of a text are looked up.
        self.longest: dict[str, int] = {}
        for word in self.counts:
            self.longest[word[:BEGINNING]] = max(len(word), self.longest.get(word[:BEGINNING], 0))
        self.unknown = total + UNKNOWN

    def split(self, text: str | None) -> list[str] | None:
        """The most probable words whose letters are the text's, in order."""
        if text is None:
            return None
        text = text.lower()
        best, starts = [0.0, *[math.inf] * len(text)], [0] * (len(text) + 1)
        run, run_start = math.inf, 0
        for end in range(1, len(text) + 1):
            first = end - 1
            longest = max(BEGINNING - 1, self.longest.get(text[first:first + BEGINNING], 0))
            for stop in range(end, min(first + longest, len(text)) + 1):
                known = self.costs.get(text[first:stop])
                if known is not None and best[first] + known < best[stop]:
                    best[stop], starts[stop] = best[first] + known, first
            # The best path on which an unknown word reaches up to here.
            fresh = best[first] + self.unknown
            if fresh < run:
                run, run_start = fresh, first
            run += LETTER
            if run <= best[end]:
                best[end], starts[end] = run, run_start
        words, end = [], len(text)
        while end:
            words.append(text[starts[end]:end])
            end = starts[end]
        return words[::-1]


def split_words(text: Column, model: WordModel) -> Column:
    """The words of each run-on text; a null text gives null, an empty one none."""
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def split(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.split(x) for x in texts], dtype="object")

    return split(text)


def _model(counts: DataFrame, most_words: int) -> WordModel:
    rows = counts.orderBy(F.desc("n"), "word").limit(most_words).collect()
    return WordModel({r.word: r.n for r in rows})


def learn_words(texts: DataFrame, text_col: str, run_on: DataFrame | None = None, run_on_col: str = "text", rounds: int = 1,
                most_words: int = MOST_WORDS) -> WordModel:
    """Learn words from texts with spaces, and more of them from texts without."""
    words = texts.select(F.explode(tokenize_unicode(text_col)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    model = _model(words, most_words)
    run_on = None if run_on is None else widen(run_on)
    for _ in range(rounds if run_on is not None else 0):
        cut = run_on.select(F.explode(split_words(F.col(run_on_col), model)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("more"))
        both = words.join(cut.where(F.col("more") >= LEAST_COUNT), "word", "full")
        model = _model(both.select("word", (F.coalesce("n", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n")), most_words)
    return model


def boundary_shares(pairs: DataFrame) -> DataFrame:
    """``(found, right)`` over all rows: shares of the places between ``original`` words that are between
    ``tokens`` too, and of those between ``tokens`` that are right."""
    @F.pandas_udf("due long, cut long, both long")
    def count(original: pd.Series, tokens: pd.Series) -> pd.DataFrame:
        places = [[np.cumsum([len(w) for w in words[:-1]]) for words in rows] for rows in (original, tokens)]
        return pd.DataFrame([(len(a), len(b), len(np.intersect1d(a, b))) for a, b in zip(*places)], columns=["due", "cut", "both"])

    sizes = pairs.select(count("original", "tokens").alias("n")).select("n.*")
    return sizes.agg(F.try_divide(F.sum("both"), F.sum("due")).alias("found"), F.try_divide(F.sum("both"), F.sum("cut")).alias("right"))


def save_word_model(model: WordModel, spark: SparkSession, path: str) -> None:
    """Write the learned words as a table, replacing an earlier one."""
    spark.createDataFrame(list(model.counts.items()), "word string, n bigint").coalesce(1).write.mode("overwrite").parquet(path)


def load_word_model(spark: SparkSession, path: str) -> WordModel:
    return WordModel({r.word: r.n for r in spark.read.parquet(path).collect()})
