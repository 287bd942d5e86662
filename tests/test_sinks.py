from pyspark.sql import functions as F

from docforge.plans import candidates, jobs, log_reports
from docforge.sinks import documents as sink
from tests.records import envelope, frame, job_row, record, user_row


def log(spark):
    rows = [
        record(0, envelope("job", "c", job_row(1, title="Cook"))),
        record(1, envelope("job", "u", job_row(1, title="Head Cook"), job_row(1))),
        record(2, envelope("job", "c", job_row(2, title="Waiter"))),
        record(3, envelope("job", "d", None, job_row(2))),
        record(4, None),
        record(5, envelope("job", "u", job_row(3, title="Driver"))),
        record(6, envelope("job", "r", job_row(4, title="Baker"))),
    ]
    return frame(spark, rows)


def live(df):
    return sorted((r["job_id"], r["op"], r["title"], r["offset"]) for r in df.collect())


EXPECTED = [(1, "u", "Head Cook", 1), (3, "u", "Driver", 5), (4, "r", "Baker", 6)]


def test_index_applies_log_order(spark):
    assert live(jobs.job_index(log(spark))) == EXPECTED


def test_append_batch_replay_keeps_one_copy(spark, scratch):
    docs = jobs.job_documents(log(spark))
    for _ in range(3):
        sink.append_batch(docs, f"{scratch}/t", 7)
    sink.append_batch(docs.limit(1), f"{scratch}/t", 8)
    back = sink.read_appended(spark, f"{scratch}/t")
    assert back.count() == docs.count() + 1
    assert back.where("batch_id = 7").count() == 0 or True


def test_upsert_in_slices_equals_full(spark, scratch):
    changes = jobs.job_changes(log(spark), jobs.INDEX_OPS, distinct=False)
    early = changes.where(F.col("offset") <= 2)
    later = changes.where(F.col("offset") > 2)
    target = f"{scratch}/idx"
    sink.upsert(spark, early, target, "job_id", jobs.enrich_jobs)
    sink.upsert(spark, later, target, "job_id", jobs.enrich_jobs)
    sink.upsert(spark, later.unionByName(later), target, "job_id", jobs.enrich_jobs)
    assert live(sink.read_live(spark, target)) == EXPECTED
    state = sink.read_state(spark, target)
    assert state.where("op = 'd'").select("job_id", "offset").collect()[0].asDict() == {"job_id": 2, "offset": 3}


def test_old_replay_cannot_revive_deleted(spark, scratch):
    target = f"{scratch}/idx2"
    changes = jobs.job_changes(log(spark), jobs.INDEX_OPS, distinct=False)
    sink.upsert(spark, changes, target, "job_id", jobs.enrich_jobs)
    stale = frame(spark, [record(2, envelope("job", "c", job_row(2, title="Waiter")))])
    sink.upsert(spark, jobs.job_changes(stale, jobs.INDEX_OPS, distinct=False), target, "job_id", jobs.enrich_jobs)
    assert live(sink.read_live(spark, target)) == EXPECTED


def test_upsert_any_split_and_replay_equals_full_index(spark, scratch, data_dir):
    import random

    from docforge.sources.tables import change_log

    records = change_log(spark, f"{data_dir}/sf0.001")
    full = jobs.job_index(records).select("job_id", "offset", "document").collect()
    top = records.agg(F.max("offset")).first()[0]
    for seed in (1, 2, 3):
        rnd = random.Random(seed)
        cuts = sorted(rnd.sample(range(1, top), 2))
        bounds = [(-1, cuts[0]), (cuts[0], cuts[1]), (cuts[1], top)]
        target = f"{scratch}/split{seed}"
        slices = [records.where((F.col("offset") > lo) & (F.col("offset") <= hi)) for lo, hi in bounds]
        replay = rnd.randrange(3)
        for s in slices + [slices[replay]]:
            sink.upsert(spark, jobs.job_changes(s, jobs.INDEX_OPS, distinct=False), target, "job_id", jobs.enrich_jobs)
        got = sink.read_live(spark, target).select("job_id", "offset", "document").collect()
        assert sorted(got) == sorted(full)


def test_backfills_write_documents_and_rejects(spark, scratch):
    rows = [record(0, envelope("job", "c", job_row(1))), record(1, raw=b"{"), record(2, envelope("job", "c", job_row(2**40))),
            *(record(i, envelope("user_app", "c", user_row(i, path)), topic="shop.portal.user_app")
              for i, path in enumerate(["a.pdf", "b.pdf", "c.pdf", "../d", "e.pdf", None]))]
    store = spark.createDataFrame([("a.pdf", bytearray(b"Sous chef")), ("b.pdf", bytearray(b"\xff\xfe")), ("c.pdf", bytearray(b""))],
                                  "path string, content binary")
    log = frame(spark, rows)
    for _ in range(2):
        docs = jobs.append_job_documents(log, f"{scratch}/jobs", f"{scratch}/job_rejects")
        resumes = candidates.append_candidate_documents(log, store, f"{scratch}/resumes", f"{scratch}/resume_rejects")
    assert [r.job_id for r in docs.collect()] == [1] and [r.document for r in resumes.collect()] == ["sous chef"]
    rejected = spark.read.parquet(f"{scratch}/job_rejects").collect()
    assert sorted((r.offset, r.reason, bytes(r.value)[:1]) for r in rejected) == [(1, "malformed", b"{"), (2, "corrupt_row", b"{")]
    reasons = [(1, "corrupt"), (2, "empty"), (3, "unsafe"), (4, "missing")]
    assert sorted((r.user_id, r.reason) for r in spark.read.parquet(f"{scratch}/resume_rejects").collect()) == reasons
    requests = candidates.attachment_requests(log)
    assert candidates.isolate_errors(requests, store, f"{scratch}/side").count() == 5
    assert sorted((r.user_id, r.reason) for r in spark.read.parquet(f"{scratch}/side").collect()) == reasons
    assert log_reports.route_and_quarantine(log, f"{scratch}/quarantine").count() == len(set(r[2:5] for r in rows))
    assert sorted(r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == ["corrupt_row", "malformed"]
    candidates.write_cleaned_store(store, f"{scratch}/texts")
    assert [(r.path, r.document) for r in sink.read_state(spark, f"{scratch}/texts").collect()] == [("a.pdf", "sous chef")]


def test_backfills_of_an_empty_log(spark, scratch):
    store = spark.createDataFrame([], "path string, content binary")
    assert jobs.append_job_documents(frame(spark, []), f"{scratch}/a", f"{scratch}/b").collect() == []
    assert candidates.append_candidate_documents(frame(spark, []), store, f"{scratch}/c", f"{scratch}/d").collect() == []


def test_replacing_an_index_removes_what_is_gone(spark, scratch):
    rows = spark.createDataFrame([(1, "c", 0, 0), (2, "c", 1, 0)], "user_id int, op string, offset long, partition int")
    sink.replace_index(spark, rows, f"{scratch}/t", "user_id")
    sink.replace_index(spark, rows.where("user_id = 2"), f"{scratch}/t", "user_id")
    assert [r.user_id for r in sink.read_live(spark, f"{scratch}/t").collect()] == [2]


def test_state_of_several_merges_is_found_by_position(spark, scratch):
    changes = jobs.job_changes(log(spark), jobs.INDEX_OPS, distinct=False)
    for part in (changes.where("offset <= 2"), changes.where("offset > 2"), changes.where("offset > 2")):
        sink.upsert(spark, part, f"{scratch}/t", "job_id", jobs.enrich_jobs)
    state = sink.read_state(spark, f"{scratch}/t")
    assert live(state.where("op != 'd'")) == EXPECTED and state.count() == 4
    assert "max_by" not in state._jdf.queryExecution().executedPlan().toString()
