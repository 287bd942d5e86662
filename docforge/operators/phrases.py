"""Neighbouring terms that form fixed phrases, found by a significance test, as a stage that learns.

``PhraseFinder`` is an estimator: fitted to documents, it gives a ``PhraseJoiner``, which keeps
phrases such as "machine learning" together as one term and can be saved with the text cleaner.
"""

from __future__ import annotations

import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docforge.runtime import persist_cut

#: Least occurrences of a phrase, and least log-likelihood ratio (the 0.1 % level of significance).
LEAST_COUNT, LEAST_SCORE = 5, 10.83

#: Phrases that a stage keeps, the most significant ones: they are saved with its parameters.
MOST_PHRASES = 200_000


def term_phrases(docs: DataFrame, tokens_col: str = "tokens", least_count: int = LEAST_COUNT, least_score: float = LEAST_SCORE) -> DataFrame:
    """``(first, second, occurrences, score)`` of neighbouring tokens that stand together more often than chance has it.

    Every occurrence counts, overlapping ones too.  ``score`` is the log-likelihood ratio of the
    two-by-two table of first and second tokens.
    """
    size = F.size(tokens_col)
    pairs = F.when(size > 1, F.arrays_zip(F.slice(tokens_col, F.lit(1), size - 1), F.slice(tokens_col, F.lit(2), size - 1)))
    found = docs.select(F.inline(pairs).alias("first", "second"))
    counts = persist_cut(found.groupBy("first", "second").agg(F.count(F.lit(1)).alias("k")))
    total = counts.agg(F.coalesce(F.sum("k"), F.lit(0))).first()[0]
    starts = counts.groupBy("first").agg(F.sum("k").alias("r"))
    ends = counts.groupBy("second").agg(F.sum("k").alias("c"))
    n = F.lit(float(total))
    k, r, c = (F.col(x).cast("double") for x in "krc")
    cells = [(k, r * c / n), (r - k, r * (n - c) / n), (c - k, (n - r) * c / n), (n - r - c + k, (n - r) * (n - c) / n)]
    score = 2 * sum((F.when(seen > 0, seen * F.ln(seen / due)).otherwise(0.0) for seen, due in cells), F.lit(0.0))
    rows = counts.where(F.col("k") >= least_count).join(starts, "first").join(ends, "second").where(k > r * c / n)
    return rows.select("first", "second", F.col("k").alias("occurrences"), score.alias("score")).where(F.col("score") >= least_score)


class PhraseJoiner(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Joins neighbouring tokens that form a known phrase with an underscore, from left to right."""

    phrases = Param(Params._dummy(), "phrases", "phrases of two words, with a space between", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol="tokens", outputCol="tokens", phrases=()):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, phrases=list(phrases))

    def _transform(self, df: DataFrame) -> DataFrame:
        known = frozenset(self.getOrDefault(self.phrases))

        def joined(tokens):
            out, i = [], 0
            while i < len(tokens):
                pair = i + 1 < len(tokens) and f"{tokens[i]} {tokens[i + 1]}" in known
                out.append(f"{tokens[i]}_{tokens[i + 1]}" if pair else tokens[i])
                i += 1 + pair
            return out

        @F.pandas_udf(T.ArrayType(T.StringType()))
        def join(tokens: pd.Series) -> pd.Series:
            return pd.Series([None if t is None else joined(t) for t in tokens], dtype="object")

        return df.withColumn(self.getOutputCol(), join(self.getInputCol()))


def phrase_joiner(found: DataFrame, inputCol: str = "tokens", outputCol: str = "tokens") -> PhraseJoiner:
    """The stage that joins the most significant of the phrases that :func:`term_phrases` found."""
    best = found.orderBy(F.desc("score"), "first", "second").limit(MOST_PHRASES).collect()
    return PhraseJoiner(inputCol=inputCol, outputCol=outputCol, phrases=[" ".join(r[:2]) for r in best])


class PhraseFinder(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the phrases of a token column."""

    leastCount = Param(Params._dummy(), "leastCount", "least occurrences of a phrase", typeConverter=TypeConverters.toInt)
    leastScore = Param(Params._dummy(), "leastScore", "least log-likelihood ratio", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol="tokens", outputCol="tokens", leastCount=LEAST_COUNT, leastScore=LEAST_SCORE):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, leastCount=leastCount, leastScore=leastScore)

    def _fit(self, df: DataFrame) -> PhraseJoiner:
        found = term_phrases(df, self.getInputCol(), self.getOrDefault(self.leastCount), self.getOrDefault(self.leastScore))
        return phrase_joiner(found, self.getInputCol(), self.getOutputCol())
