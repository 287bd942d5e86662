import random
from collections import defaultdict

from documents import documents

from docforge.llm import repeated_passages


def plain_search(rows, least):
    """Joined spans of all runs of ``least`` words that stand in two documents."""
    words = [(i, (t or "").lower().split()) for i, t in rows]
    owners = defaultdict(set)
    for i, w in words:
        for j in range(len(w) - least + 1):
            owners[tuple(w[j : j + least])].add(i)
    spans = set()
    for i, w in words:
        last = None
        for j in range(len(w) - least + 1):
            if len(owners[tuple(w[j : j + least])]) > 1:
                if last and j <= last[1]:
                    last[1] = j + least
                else:
                    spans.add((i, tuple(last))) if last else None
                    last = [j, j + least]
        spans.add((i, tuple(last))) if last else None
    return sorted((i, a, b) for i, (a, b) in spans)


def check_classes(rows, found, least):
    """Classes equal those of a plain search, and each shared run stays where it stands first."""
    words = {i: (t or "").lower().split() for i, t in rows}
    places = defaultdict(list)
    for i in sorted(words):
        for j in range(len(words[i]) - least + 1):
            places[tuple(words[i][j : j + least])].append((i, j))
    span = {(r.doc_id, j): (r.doc_id, r.start_word) for r in found for j in range(r.start_word, r.end_word)}
    root = {node: node for node in span.values()}

    def top(node):
        while root[node] != node:
            node = root[node]
        return node

    stays = set()
    for held in places.values():
        if held[0][0] != held[-1][0]:
            stays.update((held[0][0], held[0][1] + k) for k in range(least))
            for place in held[1:]:
                a, b = sorted((top(span[held[0]]), top(span[place])))
                root[b] = a
    assert {(r.doc_id, r.start_word): tuple(r.class_id) for r in found} == {node: top(node) for node in root}
    assert stays == {(r.doc_id, j) for r in found for part in r.stays for j in range(*part)}


def test_a_class_joins_documents_with_other_surroundings(spark):
    rng = random.Random(3)
    fresh = lambda n: " ".join(f"w{rng.random():.9f}" for _ in range(n))
    passage, one, two = fresh(60), (fresh(90), fresh(90)), (fresh(90), fresh(90))
    rows = [(i, f"{fresh(9)} {a} {passage} {b} {fresh(9)}") for i, (a, b) in enumerate((one, one, two, two), 1)]
    found = repeated_passages.shared_passages(documents(spark, rows)).collect()
    assert {r.doc_id: tuple(r.class_id) for r in found} == dict.fromkeys((1, 2, 3, 4), (1, 9))
    assert {r.doc_id for r in found if not r.stays} == {2, 4}
    check_classes(rows, found, 50)


def test_planted_passages_are_found_and_others_are_not(spark):
    rng = random.Random(8)
    fresh = lambda n: [f"w{rng.random():.9f}" for _ in range(n)]
    passages = [fresh(50), fresh(51), fresh(75), fresh(49), fresh(400)]
    rows = []
    for i in range(240):
        text = fresh(rng.randint(0, 120))
        if i % 3 < 2:  # one passage that most documents share, and others
            text += passages[0 if i % 2 else i % 5] + fresh(rng.randint(0, 80))
        rows.append((i, " ".join(text)))
    rows += [(1000, None), (1001, ""), (1002, "same " * 60_000), (1003, " ".join(passages[4] * 2))]
    found = repeated_passages.shared_passages(documents(spark, rows, extra=True)).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word) for r in found) == plain_search(rows, 50)
    assert all(r.other_id != r.doc_id for r in found)
    check_classes(rows, found, 50)


def test_spans_of_a_corpus_match_a_plain_search(spark, data_dir):
    found = repeated_passages.document_passages(spark, f"{data_dir}/sf0.001").collect()
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    assert sorted((r.doc_id, r.start_word, r.end_word) for r in found) == plain_search(rows, 50)
    check_classes(rows, found, 50)


def test_a_passage_within_one_that_a_document_repeats(spark):
    rng = random.Random(5)
    fresh = lambda n: " ".join(f"w{rng.random():.9f}" for _ in range(n))
    passage, around = fresh(50), fresh(30)
    rows = [(1, f"{around} {passage} {fresh(9)} {around} {passage}"), (2, f"{fresh(9)} {passage} {fresh(9)}"), (3, f"{around} {fresh(60)} {around}")]
    found = repeated_passages.shared_passages(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word) for r in found) == plain_search(rows, 50)
    check_classes(rows, found, 50)


def test_a_common_passage_leaves_few_rows_to_compare(spark):
    codes = repeated_passages.word_codes(" ".join(f"w{i}" for i in range(60)))
    places, _ = repeated_passages.minimisers(codes, 50, 8)
    ordered = codes.astype(">u4").view("u1").reshape(-1, 4)[:, 1:]
    rows = [(i, at, 50, ordered[at : at + 50].tobytes(), ordered[:at][::-1].tobytes()) for at in places.tolist() for i in range(3000)]
    suffixes = spark.createDataFrame(rows, "doc_id bigint, word bigint, after bigint, suffix binary, before binary").coalesce(1)
    found = repeated_passages._owned(suffixes, 50, 8).collect()
    assert {r.doc_id for r in found} == set(range(3000))
    assert sum(r.near_id is None for r in found) <= 11 * (1 + len(rows) // 4096)


def test_no_rows_and_no_ids(spark):
    assert repeated_passages.shared_passages(documents(spark, [])).count() == 0
    assert repeated_passages.shared_passages(documents(spark, [(None, "a " * 90), (None, "a " * 90)])).count() == 0
