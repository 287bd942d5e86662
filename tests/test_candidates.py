import datetime as dt

from pyspark.sql import functions as F

from docforge.plans import candidates as cand
from docforge.sources.object_store import extract_page_text, extract_with, fetch_from_table
from tests.records import envelope, frame, record, user_row

TOPIC = "shop.portal.user_app"


def store(spark, objects):
    when = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(p, c, when) for p, c in objects.items()], "path string, content binary, last_modified timestamp")


def test_pages_are_joined_and_counted(spark):
    df = store(spark, {"a": b"ab\x0ccd", "e": b"", "bad": b"%PDF-1.4\xff\xfe\x00", "w": b"  \n"})
    got = {r["path"]: (r["text"], r["n_pages"], r["error"]) for r in extract_page_text(df).collect()}
    assert got == {"a": ("abcd", 2, None), "e": ("", 1, None), "bad": (None, None, "corrupt"), "w": ("  \n", 1, None)}


def test_unsafe_paths_are_not_looked_up(spark):
    paths = spark.createDataFrame([(p,) for p in ["", "/etc/x", "s3://other/x", "a/../b", "..", "ok/x.pdf", "nope.pdf"]], "resume_path string")
    objects = store(spark, {"ok/x.pdf": b"hi", "/etc/x": b"secret", "a/../b": b"x"})
    got = {r["resume_path"]: r["error"] for r in fetch_from_table(paths, objects).collect()}
    assert got == {"": "unsafe", "/etc/x": "unsafe", "s3://other/x": "unsafe", "a/../b": "unsafe", "..": "unsafe",
                   "ok/x.pdf": None, "nope.pdf": "missing"}


def test_shared_path_fetched_once_rows_per_change(spark):
    rows = [
        record(0, envelope("user_app", "c", user_row(1, "cv/shared.pdf")), topic=TOPIC),
        record(1, envelope("user_app", "c", user_row(2, "cv/shared.pdf")), topic=TOPIC),
        record(2, envelope("user_app", "c", user_row(3, "cv/missing.pdf")), topic=TOPIC),
        record(3, envelope("user_app", "c", user_row(4, None)), topic=TOPIC),
        record(4, envelope("user_app", "u", user_row(5, "cv/empty.pdf")), topic=TOPIC),
        record(5, envelope("user_app", "c", user_row(6, "cv/blank.pdf")), topic=TOPIC),
    ]
    objects = store(spark, {"cv/shared.pdf": b"Python and SQL\x0cdata engineer", "cv/empty.pdf": b"", "cv/blank.pdf": b" \t "})
    docs, rejects = cand.candidate_documents(frame(spark, rows), objects)
    got = sorted((r["user_id"], r["document"]) for r in docs.collect())
    assert got == [(1, "python sqldata engineer"), (2, "python sqldata engineer"), (6, "")]
    assert sorted((r["user_id"], r["reason"]) for r in rejects.collect()) == [(3, "missing"), (5, "empty")]
    work = cand.worklist(cand.attachment_requests(frame(spark, rows)))
    assert {r["resume_path"]: r["users"] for r in work.collect()}["cv/shared.pdf"] == 2


def test_rejects_do_not_fetch_again(spark):
    records = frame(spark, [record(0, envelope("user_app", "c", user_row(1, "gone.pdf")), topic=TOPIC)])
    _, rejects = cand.candidate_documents(records, store(spark, {"a.pdf": b"x"}))
    assert [r.reason for r in rejects.collect()] == ["missing"]
    assert "content" not in rejects._jdf.queryExecution().optimizedPlan().toString()


def test_every_fetch_failing_gives_empty_result(spark):
    rows = [record(0, envelope("user_app", "c", user_row(1, "cv/none.pdf")), topic=TOPIC)]
    docs, rejects = cand.candidate_documents(frame(spark, rows), store(spark, {"other": b"x"}))
    assert docs.count() == 0
    assert rejects.count() == 1


def test_index_skips_failed_resume_and_follows_deletes(spark):
    rows = [
        record(0, envelope("user_app", "c", user_row(1, "cv/good.pdf")), topic=TOPIC),
        record(1, envelope("user_app", "u", user_row(1, "cv/missing.pdf"), user_row(1, "cv/good.pdf")), topic=TOPIC),
        record(2, envelope("user_app", "c", user_row(2, "cv/good.pdf")), topic=TOPIC),
        record(3, envelope("user_app", "d", None, user_row(2, "cv/good.pdf")), topic=TOPIC),
        record(4, envelope("user_app", "c", user_row(3, "cv/good.pdf")), topic=TOPIC),
        record(5, envelope("user_app", "u", user_row(3, ""), user_row(3, "cv/good.pdf")), topic=TOPIC),
    ]
    objects = store(spark, {"cv/good.pdf": b"kitchen manager"})
    idx = cand.candidate_index(frame(spark, rows), objects).collect()
    assert [(r["user_id"], r["offset"], r["document"]) for r in idx] == [(1, 0, "kitchen manager")]


def test_pluggable_extractor(spark):
    df = spark.createDataFrame([("a", bytearray(b"x|y")), ("b", bytearray(b"boom"))], "resume_path string, content binary")

    def pages(data):
        if data == b"boom":
            raise ValueError("unreadable")
        return data.decode().split("|")

    got = {r["resume_path"]: (r["text"], r["n_pages"], r["error"]) for r in extract_with(df, pages).collect()}
    assert got == {"a": ("xy", 2, None), "b": (None, None, "corrupt")}


def test_backfill_counts_on_tables(spark, sf001):
    docs = cand.candidate_documents_backfill(spark, sf001)
    iso = cand.attachment_error_isolation(spark, sf001)
    assert docs.count() == iso.where(F.col("reason").isNull()).count()
    assert docs.select("partition", "offset").distinct().count() == docs.count()
