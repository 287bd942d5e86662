import random
import re

import duckdb
from documents import documents, kept
from pyspark.sql import functions as F

from docforge.llm import exact_dedup

LONG = "word " * 50_000
ROWS = [(1, "Same text"), (2, "same TEXT"), (3, "Éa"), (4, "éa"), (5, None), (6, ""), (7, LONG), (8, LONG.upper()), (9, "alone"),
        (9, "alone"), (10, "same text"), (None, "no id"), (None, "No id"), (9, "another text of this id")]


def test_groups_match_reference_sql(spark, data_dir):
    found = exact_dedup.document_duplicates(spark, f"{data_dir}/sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/sf0.001/documents.parquet')")
    expected = con.execute(exact_dedup.DOCUMENT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_largest_id_of_each_text_stays(spark):
    rows = exact_dedup.exact_duplicates(documents(spark, ROWS)).collect()
    by_text = {(r.doc_id, r.digest): (r.keep_id, r.group_size, r.kept) for r in rows}
    assert len(rows) == len(ROWS)
    assert sorted(v for k, v in by_text.items() if k[0] in (1, 2, 10)) == [(10, 3, False), (10, 3, False), (10, 3, True)]
    assert sorted(v for k, v in by_text.items() if k[0] in (3, 4)) == [(3, 1, True), (4, 1, True)]
    assert sorted(v for k, v in by_text.items() if k[0] in (5, 6)) == [(6, 2, False), (6, 2, True)]


def test_dropping_leaves_one_row_of_each_text_with_all_columns(spark):
    left = kept(exact_dedup.drop_duplicates(documents(spark, ROWS, extra=True)))
    ids = [i for i, _ in left]
    assert sorted(i for i in ids if i) == [3, 4, 6, 8, 9, 9, 10] and ids.count(None) == 1


def test_texts_that_share_a_digest_are_told_apart_by_their_bytes(spark):
    first_letter = lambda text: F.substring(text, 1, 1)
    rows = exact_dedup.exact_duplicates(documents(spark, [(1, "ab"), (2, "ac"), (3, "AB"), (4, "b")]), first_letter).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in rows) == [(1, 3, 2), (2, 2, 1), (3, 3, 2), (4, 4, 1)]


def test_state_remembers_earlier_runs(spark, scratch):
    first, second = documents(spark, [(1, "a"), (2, "b")]), documents(spark, [(0, "A"), (3, "b"), (4, "c")])
    exact_dedup.exact_duplicates(first, state=f"{scratch}/state").collect()
    rows = exact_dedup.exact_duplicates(second, state=f"{scratch}/state", earlier=first).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == [(0, 1, 2, False), (3, 3, 2, True), (4, 4, 1, True)]


def test_repeated_runs_count_once(spark, scratch):
    docs = documents(spark, ROWS)
    once = sorted(map(tuple, exact_dedup.exact_duplicates(docs, state=f"{scratch}/state").collect()), key=repr)
    again = sorted(map(tuple, exact_dedup.exact_duplicates(docs.repartition(3), state=f"{scratch}/state").collect()), key=repr)
    assert once == again == sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect()), key=repr)


def test_groups_equal_a_plain_search(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice("aAbBéÉ ") for _ in range(rng.randint(0, 3)))) for i in range(400)]
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub("[A-Z]", lambda c: c[0].lower(), text), []).append(i)
    expected = sorted((i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids)
    found = exact_dedup.exact_duplicates(documents(spark, rows)).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, found.collect())) == expected


def test_empty_table(spark):
    assert exact_dedup.drop_duplicates(documents(spark, [])).count() == 0
