import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from docforge.functions import text as tx

GOLDEN = [
    ("We're hiring: C++, C#, R and Go; you'll use Node.js", "re hiring c c r go ll use node js", "re hiring go ll use node js"),
    ("5+ years of CI/CD, 10+ preferred", "5 years ci cd 10 preferred", "years ci cd 10 preferred"),
    ("Currículo de João: programação", "curr culo de jo o programa o", "curr culo de jo programa"),
    ("snake_case a|b x+y", "snake_case b x y", "snake_case"),
    ("IT jobs in the US", "jobs us", "jobs us"),
    ("data data Data", "data data data", "data data data"),
    ("the THE a I", "", ""),
    ("", "", ""),
]


def clean(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    return {r["id"]: r for r in tx.clean_text(df, "text", "document").collect()}


def test_golden_cases(spark):
    got = clean(spark, [g[0] for g in GOLDEN])
    for i, (_, tokens_clean, document) in enumerate(GOLDEN):
        assert " ".join(got[i]["tokens_clean"]) == tokens_clean
        assert got[i]["document"] == document


def test_null_text(spark):
    got = clean(spark, [None])[0]
    assert got["tokens_clean"] is None
    assert got["tokens"] == []
    assert got["document"] == ""


def test_invented_posting(spark):
    got = clean(spark, ["Night Baker Bake the bread, 5 days a week."])[0]
    assert got["tokens_clean"] == ["night", "baker", "bake", "bread", "5", "days", "week"]
    assert got["document"] == "night baker bake bread days week"


def test_stop_words_are_sparks_default():
    assert list(tx.STOP_WORDS) == list(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(tx.STOP_WORDS) == 181


def test_unicode_tokenizer(spark):
    df = spark.createDataFrame([("Currículo de João: programação",)], "text string")
    assert df.select(tx.tokenize_unicode("text")).first()[0] == ["currículo", "de", "joão", "programação"]


def test_matches_mllib_on_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where(F.col("text").isNotNull())
    ml = RegexTokenizer(inputCol="text", outputCol="t", pattern="\\W").transform(docs)
    ml = StopWordsRemover(inputCol="t", outputCol="c").transform(ml)
    ours = docs.select("doc_id", tx.tokenize("text").alias("t2"), tx.remove_stopwords(tx.tokenize("text")).alias("c2"))
    joined = ml.join(ours, "doc_id")
    assert joined.where((F.col("t") != F.col("t2")) | (F.col("c") != F.col("c2"))).count() == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ ,.é+_-\n09", max_size=40), min_size=1, max_size=8))
def test_cleaning_is_idempotent_and_case_blind(spark, texts):
    first = clean(spark, texts)
    again = clean(spark, [first[i]["document"] for i in range(len(texts))])
    upper = clean(spark, [t.upper() for t in texts])
    for i in range(len(texts)):
        assert again[i]["document"] == first[i]["document"]
        assert upper[i]["document"] == first[i]["document"]


def test_no_python_in_cleaning_plan(spark):
    df = spark.createDataFrame([("a b c",)], "text string")
    plan = tx.clean_text(df, "text")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
