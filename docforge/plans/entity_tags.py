"""Named entities in search documents, by a model learned from annotated passages."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.text import compose
from docforge.operators.entity_model import EntityModel, entity_spans, entity_tagger, fit_entity_model
from docforge.plans import jobs
from docforge.runtime import path_names, persist_cut, widen
from docforge.schemas import JOB
from docforge.sources.tables import change_log, table

PASSAGES = "annotated_texts"


@lru_cache(maxsize=4)
def _model(application: str, base_dir: str) -> EntityModel:
    return fit_entity_model(table(SparkSession.active(), base_dir, PASSAGES))


def learned_model(spark: SparkSession, base_dir: str) -> EntityModel:
    """The model learned from a folder's annotated passages, once per application."""
    return _model(spark.sparkContext.applicationId, base_dir.rstrip("/"))


def learned_tagger(spark: SparkSession, base_dir: str) -> Callable[[Column], Column] | None:
    """The tagger that both flows use; none where a folder has no annotated passages."""
    if path_names(spark, f"{base_dir.rstrip('/')}/{PASSAGES}.parquet") is None:
        return None
    return entity_tagger(learned_model(spark, base_dir))


def model_quality(passages: DataFrame, held_out: Column) -> DataFrame:
    """Per label, how well names in held-out passages are found by a model of the other passages.

    A name is found if its place and its label are right.  ``unseen`` names occur in no passage
    that the model learned from, whatever their case.
    """
    marked = passages.where("text IS NOT NULL AND entities IS NOT NULL").withColumn("held_out", held_out)
    model = fit_entity_model(marked.where("NOT held_out"))
    spans = marked.select("text_id", "held_out", "text", F.explode("entities").alias("e")).select(
        "text_id", "held_out", "e.start", "e.end", "e.label",
        F.lower(F.substring("text", F.col("e.start") + 1, F.col("e.end") - F.col("e.start"))).alias("name"))
    known = spans.where("NOT held_out").select("name").distinct().withColumn("known", F.lit(True))
    place = ["text_id", "start", "end", "label"]
    due = spans.where("held_out").join(known, "name", "left").select(*place, F.col("known").isNull().alias("unseen")).distinct()
    found = widen(marked.where("held_out")).select("text_id", F.explode(entity_spans(F.col("text"), model)).alias("e")).select(
        "text_id", "e.start", "e.end", "e.label").distinct().withColumn("found", F.lit(True))
    both = due.withColumn("due", F.lit(True)).join(found, place, "full")
    count = lambda *flags: F.count_if(F.expr(" AND ".join(f"coalesce({flag}, false)" for flag in flags)))
    rows = both.groupBy("label").agg(
        count("due").alias("names"), count("found").alias("found"), count("due", "found").alias("right"),
        count("unseen").alias("unseen_names"), count("unseen", "found").alias("unseen_found"))
    return rows.select("*", F.try_divide("right", "names").alias("recall"), F.try_divide("right", "found").alias("precision"),
                       F.try_divide("unseen_found", "unseen_names").alias("unseen_recall"))


# ---------------------------------------------------------------- entry points


def text_entities_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every name in the title and description of each live job, with its label and place."""
    live = persist_cut(jobs.job_index_state(change_log(spark, base_dir), fields=list(JOB.text_fields)).where("op != 'd'"))
    text = compose(*JOB.text_fields)
    return live.select("job_id", F.explode(entity_spans(text, learned_model(spark, base_dir))).alias("e")).select(
        "job_id", "e.start", "e.end", "e.label", F.col("e.text").alias("entity"))


def entity_model_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recall and precision of the entity model on every fifth annotated passage, which it does not learn from."""
    return model_quality(table(spark, base_dir, PASSAGES), F.col("text_id") % 5 == 0)
