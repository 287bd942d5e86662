"""The learned entity tagger; passages of the small tests are made up."""

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docforge.functions.text import compose
from docforge.operators import entity_model as em
from docforge.operators import stages
from docforge.plans import candidates, entity_tags, jobs
from docforge.sources.tables import change_log, table

WORDS = "we build and sell many things with care for people who like to read long books".split()


def passage(rng):
    name = " ".join("".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)).title() for _ in range(rng.randint(1, 2)))
    label, cue = rng.choice([("GPE", "near"), ("PERSON", "ask"), ("SKILL", "knows")])
    before = " ".join(rng.choices(WORDS, k=rng.randint(0, 6)) + [cue, ""])
    return before + name + " " + " ".join(rng.choices(WORDS, k=3)) + ".", [{"start": len(before), "end": len(before) + len(name), "label": label}]


def test_names_that_were_never_seen_are_found():
    rng = random.Random(4)
    passages = [passage(rng) for _ in range(700)]
    model = em.learn(em.EntityModel.blank(), *map(list, zip(*passages[:500])))
    right = sum([{k: e[k] for k in ("start", "end", "label")} for e in found] == due
                for found, (_, due) in zip(model.entities([t for t, _ in passages[500:]]), passages[500:]))
    assert right >= 190


def random_model(seed):
    rng = np.random.default_rng(seed)
    model = em.EntityModel.blank(("A", "B"))
    return em.EntityModel(model.labels, rng.normal(size=model.weights.shape).astype(np.float32), rng.normal(size=model.pairs.shape).astype(np.float32))


def all_tags(model, words, sentence):
    """Every allowed way to tag a sentence, with its weight."""
    scores, allowed = model.scores(words), em.allowed_pairs(5)
    for tags in itertools.product(range(5), repeat=len(sentence)):
        if all(allowed[a, b] for a, b in itertools.pairwise((0, *tags))):
            yield sum(scores[i, t] for i, t in zip(sentence, tags)) + sum(model.pairs[a, b] for a, b in itertools.pairwise(tags)), tags


def test_best_tags_and_gradient_equal_trying_all_tags():
    words = em.Words(["Ana met Bo. One two three four", "", None, "x", "a b"])
    sentences = [[0, 1, 2, 3], [4, 5, 6, 7], [8], [9, 10]]
    for seed in range(5):
        model = random_model(seed)
        best, gold = model.best_tags(words), np.array([0, 1, 2, 0, 3, 4, 0, 1, 0, 1, 1])
        error, pairs = model.gradient(words, gold)
        expected, expected_pairs = np.zeros((11, 5)), np.zeros((5, 5))
        for sentence in sentences:
            options = list(all_tags(model, words, sentence))
            assert tuple(best[sentence]) == max(options)[1]
            total = sum(np.exp(w) for w, _ in options)
            for sign, share, tags in [*((-1, np.exp(w) / total, t) for w, t in options), (1, 1, gold[sentence])]:
                for i, t in zip(sentence, tags):
                    expected[i, t] += sign * share
                for a, b in itertools.pairwise(tags):
                    expected_pairs[a, b] += sign * share
        assert np.allclose(error, expected, atol=1e-4) and np.allclose(pairs, expected_pairs, atol=1e-4)


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return entity_tags.learned_model(spark, f"{data_dir}/sf0.01")


def test_words_of_many_texts_take_little_memory():
    texts = [f"Ana{i} met Bo{i % 7} at 10:{i % 60}, then left. " * 20 for i in range(500)]
    em.Words(texts[:1])
    tracemalloc.start()
    words = em.Words(texts)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(words.ids) == 500 * 20 * 11 and kept < 80 * len(words.ids)


def test_quality_on_held_out_passages(spark, data_dir):
    rows = entity_tags.entity_model_quality(spark, f"{data_dir}/sf0.01").collect()
    assert {r.label for r in rows} == set(em.LABELS)
    total = lambda name: sum(r[name] for r in rows)
    assert total("right") >= 0.9 * total("names") and total("right") >= 0.9 * total("found")
    assert total("unseen_found") >= 0.85 * total("unseen_names") > 0


def test_both_flows_list_the_names_of_each_text(spark, data_dir, model):
    base = f"{data_dir}/sf0.001"
    tag = em.entity_tagger(model)
    records, store = change_log(spark, base), table(spark, base, "resume_files")
    docs = jobs.job_documents(records, tagger=tag).select("title", "description", "tokens_ner").limit(300).collect()
    expected = model.entities([" ".join(x for x in (r.title, r.description) if x is not None) for r in docs])
    assert [r.tokens_ner for r in docs] == [[e["text"] for e in found] for found in expected]
    assert sum(map(len, expected)) > 0
    found, _ = candidates.candidate_documents(records, store, tag)
    assert found.where(F.size("tokens_ner") > 0).count() > 0


def test_saved_model_as_a_stage(spark, scratch, model):
    em.save_entity_model(model, spark, f"{scratch}/model")
    docs = spark.createDataFrame([("Worked at Belmora Labs. Knows Kafka.",), (None,), ("",)], "text string")
    stages.fit_and_save(docs, f"{scratch}/cleaner", "text", modelPath=f"{scratch}/model")
    out = stages.apply_cleaner(stages.load_cleaner(spark, f"{scratch}/cleaner"), docs, "text").collect()
    texts = [None if r is None else [e["text"] for e in r] for r in model.entities(["Worked at Belmora Labs. Knows Kafka.", None, ""])]
    assert [r.tokens_ner for r in out] == texts and "Kafka" in texts[0]


def test_without_marked_passages_nothing_is_found(spark):
    schema = "text string, entities array<struct<start int, end int, label string>>"
    for rows in ([], [("Ana", None), (None, [])]):
        assert em.fit_entity_model(spark.createDataFrame(rows, schema)).entities(["Ana met Bo."]) == [[]]


def test_names_are_searched_in_parts_of_bounded_size(monkeypatch):
    sizes = []

    class Counted(em.Words):
        def __init__(self, texts):
            sizes.append(sum(len(x or "") for x in texts))
            super().__init__(texts)

    monkeypatch.setattr(em, "Words", Counted)
    model = em.EntityModel.blank()
    model.weights[:, 1] = 1
    texts = ["Ada met Bo. " * 2000, None, ""] * 40
    found = model.entities(texts)
    assert len(found) == len(texts) and found[0] and found[0] == found[-3] and found[1] == found[2] == []
    assert max(sizes) <= em.CHARACTERS_AT_ONCE + len(texts[0]) and sum(sizes) == 40 * len(texts[0])
    assert model.entities([]) == []


def test_names_of_one_batch_are_handed_over_in_parts(model):
    texts = ["Ana works at Belmora Labs. Knows Kafka. " * 500, None, ""] * 40
    parts = list(em.entity_tagger(model).func(iter([pa.array(texts)])))
    assert len(parts) > 2 and sum(map(len, parts)) == len(texts)
    assert pa.chunked_array(parts).to_pylist() == [[e["text"] for e in found] for found in model.entities(texts)]
