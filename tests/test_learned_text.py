"""Phrases, languages and lost spaces; texts of the small tests are made up."""

import duckdb
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from docforge.functions.text import tokenize_unicode
from docforge.operators import languages, phrases, word_model
from docforge.plans import text_reports


def test_phrase_stage_learns_is_saved_and_joins(spark, scratch):
    rows = [(["deep", "learning", "for", "all"],)] * 20 + [(["deep", "sea"],), (["for", "learning"],), ([],), (None,), (["one"],), (["deep", "learning", "deep", "learning"],)]
    docs = spark.createDataFrame(rows, "tokens array<string>")
    Pipeline(stages=[phrases.PhraseFinder(outputCol="terms")]).fit(docs).write().save(f"{scratch}/stage")
    out = PipelineModel.load(f"{scratch}/stage").transform(docs).distinct().collect()
    terms = {tuple(r.tokens or ()): r.terms for r in out}
    assert terms[("deep", "learning", "deep", "learning")] == ["deep_learning", "deep_learning"]
    assert terms[("deep", "sea")] == ["deep", "sea"] and terms[("one",)] == ["one"]
    assert phrases.term_phrases(docs.limit(0)).collect() == []


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = text_reports.text_clean_by_language(spark, f"{data_dir}/sf0.01")
    held_out = docs.where("lang IS NOT NULL AND doc_id % 5 = 0").where(F.size(tokenize_unicode("text")) >= 10).select("doc_id", "lang")
    shares = held_out.join(found, "doc_id").agg(F.avg((F.col("lang") == F.col("language")).cast("int")), F.count("*")).first()
    assert shares[1] > 50 and shares[0] >= 0.95
    assert found.count() == docs.count()


def test_stop_words_of_each_language(spark, scratch):
    rows = [(1, "the cat and the dog are here with us", "en"), (2, "der hund und die katze sind nicht hier", "de"), (3, "tlh qapla the und", "tlh"),
            (6, None, "en"), (10, "the dog and the cat are with the bird", "de"), (15, None, None), (20, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = F.col("lang").isNotNull() & (F.col("doc_id") % 5 != 0)
    languages.save_language_model(languages.learn_languages(docs.where(known)), spark, f"{scratch}/model")
    model = languages.load_language_model(spark, f"{scratch}/model")
    found = {r.doc_id: (r.language, r.tokens) for r in text_reports.clean_by_language(docs, model, known).collect()}
    assert found[1] == ("en", ["cat", "dog", "us"]) and found[2] == ("de", ["hund", "katze"])
    assert found[3] == ("tlh", ["tlh", "qapla", "the", "und"]) and found[10] == ("en", ["dog", "cat", "bird"])
    assert found[6] == ("en", None) and found[15][1] is None and found[20][1] == []
    nothing = languages.learn_languages(docs.limit(0))
    assert {r.language for r in text_reports.clean_by_language(docs, nothing, F.lit(False)).collect()} == {None}


def test_spaces_are_put_back(spark, scratch):
    texts = spark.createDataFrame([("The night baker bakes bread, and the day baker sleeps.",)] * 3, "text string")
    run_on = spark.createDataFrame([("thebakersleeps",), ("breadzzyxandbread",), ("",), (None,), *[("thezzyxbaker",)] * 6], "text string")
    word_model.save_word_model(word_model.learn_words(texts, "text", run_on), spark, f"{scratch}/words")
    model = word_model.load_word_model(spark, f"{scratch}/words")
    found = [r.w for r in run_on.select(word_model.split_words(F.col("text"), model).alias("w")).collect()]
    assert found[:5] == [["the", "baker", "sleeps"], ["bread", "zzyx", "and", "bread"], [], None, ["the", "zzyx", "baker"]]
    assert "zzyx" in model.counts
    pairs = spark.createDataFrame([(["a", "bc", "d"], ["ab", "c", "d"]), (["x"], ["x"]), ([], [])], "original array<string>, tokens array<string>")
    assert tuple(word_model.boundary_shares(pairs).first()) == (0.5, 0.5)


def brute_split(model, text):
    """The cheapest words by trying every way to cut a text."""
    cost = lambda w: min(model.costs.get(w, 1e9), model.unknown + word_model.LETTER * len(w))
    cuts = [[text[a:b] for a, b in zip((0, *c), (*c, len(text)))] for c in
            ([i + 1 for i in range(len(text) - 1) if mask >> i & 1] for mask in range(1 << (len(text) - 1)))]
    return min(sum(map(cost, words)) for words in cuts), cost


def test_lattice_finds_the_cheapest_words():
    model = word_model.WordModel({"ab": 5, "abc": 3, "c": 2, "ca": 9, "bca": 1, "b": 1})
    for text in ("abcab", "cabcabca", "xxabcx", "bbca", "aaaa"):
        best, cost = brute_split(model, text)
        words = model.split(text)
        assert "".join(words) == text and abs(sum(map(cost, words)) - best) < 1e-9


def test_one_long_word_does_not_slow_down_the_others():
    class Counted(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    model = word_model.WordModel({"baker": 9, "bread": 9, "a": 5, "q" * 500: 5})
    model.costs = Counted(model.costs)
    assert model.split("bakerabread" * 50) == ["baker", "a", "bread"] * 50
    assert model.costs.asked < 5 * len("bakerabread" * 50)
    assert model.split("q" * 500 + "baker") == ["q" * 500, "baker"]
