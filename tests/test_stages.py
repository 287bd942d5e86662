from pyspark.ml import PipelineModel

from docforge.functions import text as tx
from docforge.operators import stages


def test_saved_cleaner_equals_column_functions(spark, scratch, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    seeds = spark.read.parquet(f"{sf001}/seed_postings.parquet").select("description")
    stages.fit_and_save(seeds, f"{scratch}/cleaner", "text")
    stages.fit_and_save(seeds, f"{scratch}/cleaner", "text")
    model = PipelineModel.load(f"{scratch}/cleaner")
    got = stages.apply_cleaner(model, docs, "text", "document").select("doc_id", "document", "tokens", "tokens_clean")
    want = tx.clean_text(docs, "text", "document").select("doc_id", "document", "tokens", "tokens_clean")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_load_fits_when_absent(spark, scratch):
    seeds = spark.createDataFrame([("Cook needed",)], "document string")
    model = stages.load_cleaner(spark, f"{scratch}/absent", fit_on=seeds)
    out = stages.apply_cleaner(model, seeds, "document").first()
    assert out["document"] == "cook needed" and out["tokens_ner"] == []
