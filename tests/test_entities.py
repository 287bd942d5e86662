import random

from docforge.operators import entities


def brute(tokens, phrases):
    keys = {tuple(p.split()) for p in phrases}
    longest = max((len(k) for k in keys), default=0)
    spans = [(i, j) for i in range(len(tokens)) for j in range(i + 1, min(len(tokens), i + longest) + 1)
             if tuple(tokens[i:j]) in keys]
    near = {}
    for s in spans:
        near.setdefault(s[0], []).append(s)
    # A containing span starts at most ``longest`` positions earlier.
    spans = [s for s in spans if not any(o != s and o[0] <= s[0] and o[1] >= s[1]
                                         for k in range(s[0] - longest, s[0] + 1) for o in near.get(k, []))]
    spans.sort(key=lambda s: (s[0], -(s[1] - s[0])))
    kept, last = [], -1
    for s, e in spans:
        if s >= last:
            kept.append(" ".join(tokens[s:e]))
            last = e
    return kept


def test_contained_match_dropped():
    assert entities.match_phrases(["red", "widget", "red"], frozenset({"red", "red widget"}), 2) == ["red widget", "red"]


def test_matcher_equals_brute_force():
    rnd = random.Random(7)
    vocab = ["a1", "b2", "c3", "d4", "e5"]
    for _ in range(300):
        phrases = {" ".join(rnd.choices(vocab, k=rnd.randint(1, 3))) for _ in range(rnd.randint(1, 6))}
        tokens = rnd.choices(vocab, k=rnd.randint(0, 12))
        longest = max(len(p.split()) for p in phrases)
        assert entities.match_phrases(tokens, frozenset(phrases), longest) == brute(tokens, phrases)


def test_dictionary_cleaning_and_both_plans(spark):
    # Phrases made up for the test: repeats, case, blanks, a stop word only.
    phrases = spark.createDataFrame(
        [(" Red Widget ", "SKILL"), ("red widget", "SKILL"), ("RED", "ORG"), ("the", "ROLE"), ("blue sky", "GPE")],
        "phrase string, label string",
    )
    docs = spark.createDataFrame([(1, ["red", "widget", "red"]), (2, []), (3, None), (4, ["blue", "sky", "red"])],
                                 "job_id int, tokens array<string>")
    inline = entities.tag_phrases(docs, phrases, key="job_id")
    joined = entities.tag_phrases_join(docs, entities.phrase_dictionary(phrases), "tokens", "entities", "job_id")
    want = {1: ["red widget", "red"], 2: [], 3: [], 4: ["blue sky", "red"]}
    assert {r["job_id"]: r["entities"] for r in inline.collect()} == want
    assert {r["job_id"]: r["entities"] for r in joined.collect()} == want
