"""Entity tagging of token lists.

Dictionary tagging finds runs of consecutive tokens equal to a phrase's tokens.  A
match contained in a longer match is dropped; of overlapping matches the one that
starts first wins, then the longer.  Entities are listed by position, repeats kept.

The dictionary is small and fixed, so after a size check it travels with each task
and matching runs row by row in Arrow batches, with no shuffle.  A dictionary beyond
the size limit is matched by joining token n-grams with the phrase table instead.

Model tagging runs a pretrained tagger in Arrow batches, loading the model once per
Python worker.
"""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docforge.functions import text as tx
from docforge.runtime import persist_cut

MAX_INLINE_PHRASES = 200_000


def phrase_dictionary(phrases: DataFrame, phrase_col: str = "phrase") -> DataFrame:
    """Distinct phrases as cleaned token strings: ``(key, n)`` where ``key`` is the tokens
    joined by a space and ``n`` their count.  Phrases without tokens are dropped."""
    cleaned = phrases.select(tx.drop_short_tokens(tx.remove_stopwords(tx.tokenize(F.trim(phrase_col)))).alias("t"))
    cleaned = cleaned.where(F.size("t") > 0)
    return cleaned.select(F.array_join("t", " ").alias("key"), F.size("t").alias("n")).distinct()


def save_phrase_dictionary(phrases: DataFrame, path: str) -> None:
    phrase_dictionary(phrases).write.mode("overwrite").parquet(path)


def tag_saved_phrases(docs: DataFrame, path: str, tokens_col: str, out_col: str) -> DataFrame:
    """Add entity strings from a saved phrase dictionary of any size."""
    dictionary = docs.sparkSession.read.parquet(path)
    if dictionary.count() <= MAX_INLINE_PHRASES:
        return docs.withColumn(out_col, tag_phrases_column(tokens_col, inline_dictionary(dictionary)))
    numbered = persist_cut(docs.withColumn("_row", F.monotonically_increasing_id()))
    return tag_phrases_join(numbered, dictionary, tokens_col, out_col, "_row").drop("_row")


def inline_dictionary(dictionary: DataFrame, limit: int = MAX_INLINE_PHRASES) -> dict[str, int]:
    """The dictionary as a Python mapping, refused when larger than ``limit`` entries."""
    rows = dictionary.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"phrase dictionary exceeds {limit} entries; use tag_phrases_join")
    return {r["key"]: int(r["n"]) for r in rows}


def resolve_matches(tokens, starts) -> list[str]:
    """Kept entity strings from matches ``(s, n)`` sorted by start, one per start.

    A match whose end does not pass the greatest earlier end lies inside a longer match
    and is dropped; a match starting before the end of the last kept one overlaps it
    and is dropped.
    """
    out = []
    max_end = last_end = -1
    for s, n in starts:
        end = s + n
        if end > max_end and s >= last_end:
            out.append(" ".join(tokens[s:end]))
            last_end = end
        max_end = max(max_end, end)
    return out


def match_phrases(tokens, phrases: frozenset, longest: int) -> list[str]:
    """Entity strings of one token list: the longest phrase at each start, resolved."""
    if tokens is None:
        return []
    toks = list(tokens)
    starts = []
    for i in range(len(toks)):
        for n in range(min(longest, len(toks) - i), 0, -1):
            if " ".join(toks[i : i + n]) in phrases:
                starts.append((i, n))
                break
    return resolve_matches(toks, starts)


def tag_phrases_column(tokens: str | Column, dictionary: dict[str, int]) -> Column:
    """Entity strings of a token list against an inline phrase dictionary.

    Runs in Arrow batches; the dictionary (size-checked) travels with the task.
    """
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    if not dictionary:
        return tx.empty_tokens()
    phrases = frozenset(dictionary)
    longest = max(dictionary.values())

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def tag(series: pd.Series) -> pd.Series:
        return pd.Series([match_phrases(v, phrases, longest) for v in series])

    return tag(t)


def tag_phrases(docs: DataFrame, phrases: DataFrame, tokens_col: str = "tokens", out_col: str = "entities",
                key: str | None = None) -> DataFrame:
    """Add entity strings to every row; inline when the dictionary is small enough,
    else by the join plan (which needs a unique row ``key``)."""
    dictionary = phrase_dictionary(phrases)
    try:
        inline = inline_dictionary(dictionary)
    except ValueError:
        if key is None:
            raise
        return tag_phrases_join(docs, dictionary, tokens_col, out_col, key)
    return docs.withColumn(out_col, tag_phrases_column(tokens_col, inline))


def tag_phrases_join(docs: DataFrame, dictionary: DataFrame, tokens_col: str, out_col: str, key: str) -> DataFrame:
    """Dictionary tagging for dictionaries of any size: token n-grams are joined with the
    phrase table, the longest match per start is regrouped per row (only matches are
    shuffled) and overlaps are resolved in Arrow batches."""
    longest = dictionary.agg(F.max("n")).first()[0] or 0
    def runs(n):
        starts = F.when(F.size(tokens_col) >= n, F.sequence(F.lit(0), F.size(tokens_col) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda s: F.struct(s.alias("s"), n.alias("n"), F.array_join(F.slice(tokens_col, s + 1, n), " ").alias("key")))

    grams = docs.select(key, F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(max(longest, 1))), runs))).alias("g"))
    hits = grams.join(dictionary.select("key"), F.col("g.key") == F.col("key"), "left_semi")
    best = hits.groupBy(key, F.col("g.s").alias("s")).agg(F.max("g.n").cast("int").alias("n"))
    starts = best.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("s", "n"))).alias("_starts"))
    joined = docs.join(starts, key, "left")

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def resolve(tokens: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for toks, st in zip(tokens, found):
            if toks is None or st is None:
                out.append([])
            else:
                out.append(resolve_matches(list(toks), [(int(m["s"]), int(m["n"])) for m in st]))
        return pd.Series(out)

    return joined.withColumn(out_col, resolve(F.col(tokens_col), F.col("_starts"))).drop("_starts")


@lru_cache(maxsize=4)
def _load_tagger(name: str):
    module, _, attr = name.partition(":")
    return getattr(importlib.import_module(module), attr)()


def model_tagger_column(tokens: str | Column, tagger_name: str, batch_size: int = 64) -> Column:
    """Entities from a pretrained tagger named ``module:factory``.

    The factory returns ``texts -> list of entity lists``; it is called once per Python
    worker, and texts are the tokens joined by spaces, in Arrow batches.
    """
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _load_tagger(tagger_name)
        for series in batches:
            texts = [" ".join(t) if t is not None else None for t in series]
            out = []
            for start in range(0, len(texts), batch_size):
                chunk = texts[start : start + batch_size]
                got = model([t for t in chunk if t is not None])
                it = iter(got)
                out.extend([list(next(it)) if t is not None else [] for t in chunk])
            yield pd.Series(out)

    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return tag(t)


def spacy_tagger(model: str = "en_core_web_trf"):
    """A spaCy pipeline as a batch tagger (spaCy and the model must be installed)."""
    import spacy

    nlp = spacy.load(model)

    def run(texts):
        return [[ent.text for ent in doc.ents] for doc in nlp.pipe(texts)]

    return run
