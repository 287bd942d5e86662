"""Text cleaning over a whole corpus (``doc_id``, ``text``), step by step or all at once,
and the saved cleaner that batch and streaming jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions import text as tx
from docforge.operators import stages
from docforge.operators.languages import (
    LanguageModel, learn_languages, load_language_model, predicted_language, remove_stopwords_of, save_language_model,
)
from docforge.runtime import checkpoint_root, widen, work_dir
from docforge.sources.tables import table


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared documents table, spread over the cluster (its text dominates the cost)."""
    return widen(table(spark, base_dir, "documents").select("doc_id", "text"))


def clean_corpus(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``document``, ``tokens`` and ``tokens_clean`` for every row of a corpus."""
    return tx.clean_text(docs, text_col, "document")


def cleaner_path(spark: SparkSession) -> str:
    """Where jobs of this cluster keep the saved text cleaner."""
    return f"{checkpoint_root(spark)}/docforge/text_cleaner"


# ---------------------------------------------------------------- entry points


def text_clean_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_corpus(corpus(spark, base_dir)).select("doc_id", "document", "tokens", "tokens_clean")


def text_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus(spark, base_dir).select("doc_id", tx.tokenize("text").alias("tokens"))


def text_tokenize_unicode(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus(spark, base_dir).select("doc_id", tx.tokenize_unicode("text").alias("tokens"))


def text_remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus(spark, base_dir).select("doc_id", tx.remove_stopwords(tx.tokenize("text")).alias("tokens_clean"))


def text_drop_short_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = tx.remove_stopwords(tx.tokenize("text"))
    return corpus(spark, base_dir).select("doc_id", tx.drop_short_tokens(cleaned).alias("tokens"))


def document_from_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    tokens = tx.drop_short_tokens(tx.remove_stopwords(tx.tokenize("text")))
    return corpus(spark, base_dir).select("doc_id", tx.join_tokens(tokens).alias("document"))


def text_cleaner_fit_save(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the cleaner on the seed postings, save it, and return the cleaned seeds."""
    seeds = table(spark, base_dir, "seed_postings").select("title", "description")
    model = stages.fit_and_save(seeds, cleaner_path(spark), "description")
    staged = seeds.withColumn("source_description", F.col("description"))
    out = stages.apply_cleaner(model, staged, "description", "document")
    return out.select("title", "source_description", "document", "tokens", "tokens_clean", "tokens_ner")


def text_cleaner_reload_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the saved cleaner once (fitting it on the seed postings if none is saved)."""
    seeds = table(spark, base_dir, "seed_postings").select(F.col("description").alias("text"))
    model = stages.load_cleaner(spark, cleaner_path(spark), fit_on=seeds, text_col="text")
    docs = corpus(spark, base_dir)
    # The saved cleaner reads "description"; point the corpus text at it.
    staged = docs.withColumnRenamed("text", _input_column(model))
    out = stages.apply_cleaner(model, staged, _input_column(model), "document")
    return out.select("doc_id", "document", "tokens", "tokens_clean")


def _input_column(model) -> str:
    return model.stages[0].getInputCol()


def custom_stage_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user-defined stage (a three-character minimum on top of the cleaner) inside the
    pipeline, saved and loaded back before it is applied to the corpus."""
    docs = corpus(spark, base_dir)
    extra = stages.ShortTokenFilter(inputCol="tokens", outputCol="tokens_long", minLength=3)
    pipeline = stages.build_cleaner("text", extra_stages=[extra])
    path = f"{checkpoint_root(spark)}/docforge/custom_cleaner"
    pipeline.fit(docs).write().overwrite().save(path)
    model = stages.PipelineModel.load(path)
    out = stages.apply_cleaner(model, docs, "text", "document")
    return out.select("doc_id", "document", "tokens", "tokens_clean", "tokens_long")


def _clean_corpus_sql() -> str:
    clean = tx.clean_sql("text")
    return f"""
SELECT doc_id, {clean['document']} AS document, {clean['tokens']} AS tokens, {clean['tokens_clean']} AS tokens_clean
FROM documents
"""


# Reference SQL (DuckDB) for the whole-corpus cleaning.
CLEAN_CORPUS_SQL = _clean_corpus_sql()


def _step_sql(column: str, name: str) -> str:
    return f"SELECT doc_id, {tx.clean_sql('text')[column] if column != 'words' else _words_sql()} AS {name} FROM documents"


def _words_sql() -> str:
    inner = tx.clean_sql("text")["tokens_clean"]
    # The tokenizer is the list inside the stop-word filter.
    return inner[len("list_filter("): inner.index(", lambda x: NOT list_contains(")]


TOKENIZE_SQL = _step_sql("words", "tokens")
REMOVE_STOPWORDS_SQL = _step_sql("tokens_clean", "tokens_clean")
DROP_SHORT_TOKENS_SQL = _step_sql("tokens", "tokens")
DOCUMENT_FROM_TOKENS_SQL = _step_sql("document", "document")


def clean_by_language(docs: DataFrame, model: LanguageModel, known: Column) -> DataFrame:
    """``(doc_id, language, tokens)``: Unicode tokens without the stop words of each text's language.

    Where ``known`` holds, a row's own ``lang`` counts; else it is predicted from the text alone.
    """
    language = F.when(known, F.col("lang")).otherwise(predicted_language(F.col("text"), model))
    rows = docs.select("doc_id", language.alias("language"), tx.tokenize_unicode("text").alias("tokens"))
    tokens = remove_stopwords_of(F.col("tokens"), F.col("language"), model.languages, docs.sparkSession)
    return rows.select("doc_id", "language", tokens.alias("tokens"))


def text_clean_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the corpus with the stop words of each text's language, learned from four fifths of the documents."""
    docs = widen(table(spark, base_dir, "documents"))
    learned_from = F.col("lang").isNotNull() & (F.col("doc_id") % 5 != 0)
    path = work_dir(spark, "language-model")
    save_language_model(learn_languages(docs.where(learned_from)), spark, path)
    return clean_by_language(docs, load_language_model(spark, path), learned_from)
