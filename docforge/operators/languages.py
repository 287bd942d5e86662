"""Recognise the language of a text by its letter sequences, and remove that language's stop words.

The model is a naive Bayes classifier over runs of one to three letters.  The runs are counted over
all training texts, in the tasks; only the sums, a table of bounded size for each language, reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.text import remove_stopwords

#: Rows of the table that letter sequences are hashed to.
TABLE_ROWS = 1 << 16

#: Spark ML's name of the stop list for each ISO 639-1 code.
STOP_LISTS = {
    "da": "danish", "de": "german", "en": "english", "es": "spanish", "fi": "finnish", "fr": "french", "hu": "hungarian",
    "it": "italian", "nl": "dutch", "no": "norwegian", "pt": "portuguese", "ru": "russian", "sv": "swedish", "tr": "turkish",
}


def letter_runs(text: str | None) -> np.ndarray:
    """Table rows of all runs of one to three letters; other characters count as a space."""
    letters = "".join(c if c.isalpha() else " " for c in f" {(text or '').lower()} ")
    codes = np.frombuffer(" ".join(letters.split()).join("  ").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    rows, mixed = [], np.zeros(len(codes), np.uint64)
    for size in range(1, 4):
        end = max(0, len(codes) - size + 1)
        mixed = mixed[:end] * np.uint64(1_000_003) + codes[size - 1:size - 1 + end] + np.uint64(size)
        rows.append((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
    return np.concatenate(rows).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Log-probability of each table row, and of each language.
    rows: np.ndarray
    prior: np.ndarray

    def predict(self, text: str | None) -> str | None:
        """The most probable language; none if the model knows none."""
        if not self.languages:
            return None
        return self.languages[int(np.argmax(self.prior + self.rows[:, letter_runs(text)].sum(axis=1)))]


def learn_languages(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Learn from texts of known language; rows without one are left out."""
    known = docs.where(F.col(language_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(language_col).alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                table = sums.setdefault(lang, np.zeros(TABLE_ROWS + 1, np.int64))
                table[:-1] += np.bincount(letter_runs(text), minlength=TABLE_ROWS)
                table[-1] += 1
        for lang, table in sums.items():
            used = np.flatnonzero(table)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "row": used, "n": table[used]})

    sums = known.mapInArrow(count, "lang string, row bigint, n bigint").groupBy("lang", "row").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    table = np.zeros((len(languages), TABLE_ROWS + 1))
    table[[languages.index(x) for x in sums["lang"]], sums["row"].to_numpy(np.int64)] = sums["n"]
    runs, texts = table[:, :-1] + 0.5, table[:, -1]
    return LanguageModel(languages, np.log(runs / runs.sum(axis=1, keepdims=True)), np.log(texts / max(1, texts.sum())))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    @F.pandas_udf("string")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.predict(x) for x in texts], dtype="object")

    return predict(text)


def remove_stopwords_of(tokens: Column, language: Column, languages: list[str], spark: SparkSession) -> Column:
    """Tokens without the stop words of each row's language, which is one of ``languages``.

    A language without a stop list, or null, removes nothing.
    """
    lists = spark.sparkContext._jvm.org.apache.spark.ml.feature.StopWordsRemover
    result = None
    for code in languages:
        if code in STOP_LISTS:
            without = remove_stopwords(tokens, list(lists.loadDefaultStopWords(STOP_LISTS[code])))
            result = (F if result is None else result).when(language == code, without)
    return tokens if result is None else result.otherwise(tokens)


def save_language_model(model: LanguageModel, spark: SparkSession, path: str) -> None:
    """Write a model as a table with a row per language, replacing an earlier one."""
    rows = [(lang, bytearray(r.astype(np.float32).tobytes()), float(p)) for lang, r, p in zip(model.languages, model.rows, model.prior)]
    spark.createDataFrame(rows, "lang string, rows binary, prior double").coalesce(1).write.mode("overwrite").parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    found = sorted(spark.read.parquet(path).collect())
    rows = np.array([np.frombuffer(r.rows, np.float32) for r in found]).reshape(-1, TABLE_ROWS)
    return LanguageModel([r.lang for r in found], rows, np.array([r.prior for r in found]))
