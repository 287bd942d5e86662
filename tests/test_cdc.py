import json

from pyspark.sql import functions as F

from docforge.functions.cdc import epoch_seconds, payload_extract
from docforge.operators.records import decode
from docforge.plans import jobs, log_reports
from tests.records import envelope, frame, job_row, record, user_row


def kinds(spark, rows):
    d = decode(frame(spark, rows), None, source_fields=())
    return {r["offset"]: r["kind"] for r in d.collect()}


def test_record_kinds(spark):
    rows = [
        record(0, envelope("job", "c", job_row(1))),
        record(1, envelope("job", "u", job_row(1), job_row(1))),
        record(2, envelope("job", "d", None, job_row(1))),
        record(3, envelope("job", "r", job_row(2))),
        record(4, None),
        record(5, raw=b'{"schema":{},"payload":{"before":null,"after":{"job_id":3'),
        record(6, raw=b"\xff\xfe not text"),
        record(7, envelope("job", "c", job_row(4)), wrapped=False),
        record(8, {"source": {"db": "portal"}, "ddl": "ALTER TABLE job ADD x INT", "databaseName": "portal"}),
        record(9, envelope("job", "t", job_row(5))),
    ]
    assert kinds(spark, rows) == {
        0: "create", 1: "update", 2: "delete", 3: "snapshot", 4: "tombstone",
        5: "malformed", 6: "malformed", 7: "no_payload", 8: "schema_change", 9: "other",
    }


def test_routing_reasons(spark):
    rows = [
        record(0, envelope("job", "c", job_row(1))),
        record(1, envelope("job", "c", job_row(5_000_000_000))),
        record(2, envelope("invoice", "c", {"invoice_id": 1}, db="billing"), topic="shop.billing.invoice"),
        record(3, envelope("user_app", "c", user_row(9, "cv/9.pdf")), topic="shop.portal.user_app"),
        record(4, None),
        record(5, raw=b'{"payload": {"op": "c"'),
    ]
    routed = {r["offset"]: (r["route"], r["reason"]) for r in log_reports.route_records(frame(spark, rows)).collect()}
    assert routed == {
        0: ("job", None),
        1: ("rejected", "corrupt_row"),
        2: ("rejected", "unknown_table"),
        3: ("user_app", None),
        4: ("skipped", "tombstone"),
        5: ("rejected", "malformed"),
    }


def test_invented_value_becomes_document(spark):
    rows = [record(0, envelope("job", "c", job_row(7)))]
    doc = jobs.job_documents(frame(spark, rows)).first()
    assert doc["update_date"] == 1704067207
    assert doc["tokens_clean"] == ["night", "baker", "bake", "bread", "5", "days", "week"]
    assert doc["document"] == "night baker bake bread days week"
    assert doc["tokens_ner"] == []


def test_overflowing_id_and_fields(spark):
    rows = [
        record(0, envelope("job", "c", job_row(5_000_000_000))),
        record(1, envelope("job", "c", job_row(8, user_id=9_000_000_000))),
    ]
    docs = jobs.job_documents(frame(spark, rows)).collect()
    assert [(d["job_id"], d["user_id"]) for d in docs] == [(8, None)]


def test_epoch_seconds_units_agree(spark):
    df = spark.createDataFrame(
        [("2024-01-01T00:00:07Z", "1704067207", "1704067207000", "1704067207000000", "2024-01-01T00:00:07.9")],
        "iso string, s string, ms string, us string, bare string",
    )
    got = df.select(
        epoch_seconds("iso", "iso"), epoch_seconds("s", "s"), epoch_seconds("ms", "ms"),
        epoch_seconds("us", "us"), epoch_seconds("bare", "iso"),
    ).first()
    assert list(got) == [1704067207] * 5


def test_epoch_seconds_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2024-01-01T00:00:07",), ("nonsense",), (None,)], "t string")
        assert [r[0] for r in df.select(epoch_seconds("t")).collect()] == [1704067207, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_op_filter_keeps_missing_ops(spark):
    rows = [
        record(0, envelope("job", "c", job_row(1))),
        record(1, envelope("job", "d", None, job_row(1))),
        record(2, {"source": {"db": "portal"}, "ddl": "DROP TABLE x"}),
        record(3, None),
    ]
    kept = sorted(r["offset"] for r in log_reports.op_filter(frame(spark, rows)).collect())
    assert kept == [0, 2]


def test_copies_count_once(spark):
    rows = [record(0, envelope("job", "c", job_row(1)))] * 3 + [record(1, envelope("job", "u", job_row(1), job_row(1)))]
    docs = jobs.job_documents(frame(spark, rows))
    assert docs.count() == 2


def test_single_parse_per_record(spark):
    rows = [record(0, envelope("job", "c", job_row(1)))]
    plan = jobs.job_documents(frame(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "CartesianProduct" not in plan


def test_late_records(spark):
    rows = [
        record(0, envelope("job", "c", job_row(1), ts_ms=1000)),
        record(1, envelope("job", "u", job_row(1), job_row(1), ts_ms=5000)),
        record(2, envelope("job", "u", job_row(1), job_row(1), ts_ms=2000)),
        record(3, envelope("job", "u", job_row(1), job_row(1), ts_ms=6000)),
    ]
    late = [(r["offset"], r["behind_ms"]) for r in log_reports.late_records(frame(spark, rows)).collect()]
    assert late == [(2, 3000)]


def test_replay_groups(spark):
    a = envelope("job", "c", job_row(1))
    rows = [record(0, a), record(1, a), record(1, a), record(2, envelope("job", "u", job_row(1), job_row(1)))]
    got = {(r["offset"], r["copies"]) for r in log_reports.replay_dedup(frame(spark, rows)).collect()}
    assert got == {(0, 2), (2, 1)}
    kinds_out = {(r["kind"], r["records"], r["resent"]) for r in log_reports.record_kinds(frame(spark, rows)).collect()}
    assert kinds_out == {("create", 2, 1), ("update", 1, 0)}


def test_refresh_only_updates(spark):
    base = job_row(1, title="Cook")
    rows = [
        record(0, envelope("job", "c", base)),
        record(1, envelope("job", "u", dict(base, update_date="2024-02-01T00:00:00Z"), base)),
        record(2, envelope("job", "u", dict(base, title="Chef"), base)),
        record(2, envelope("job", "u", dict(base, title="Chef"), base)),
    ]
    got = jobs.refresh_only_updates(frame(spark, rows)).collect()
    assert [(r["job_id"], r["updates"], r["refresh_only"], r["refresh_share"]) for r in got] == [(1, 2, 1, 0.5)]


def test_times_are_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = [("2024-01-01", 1704067200), ("2024-01-01T00:00:07", 1704067207), ("2024-01-01 01:00:00+01:00", 1704067200), ("2024-13-01", None), (" ", None)]
    log = frame(spark, [record(0, envelope("job", "c", job_row(1), ts_ms=1709251199999)), record(1, envelope("job", "c", job_row(2), ts_ms=1709251200000))])
    try:
        for zone in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(rows, "raw string, seconds long")
            assert df.where(~epoch_seconds("raw").eqNullSafe(F.col("seconds"))).collect() == []
            assert sorted(str(r.day) for r in log_reports.capture_lag(log).collect()) == ["2024-02-29", "2024-03-01"]
            assert sorted(str(r.day) for r in log_reports.distinct_jobs_daily(log).collect()) == ["2024-02-29", "2024-03-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_payload_of_any_json_type(spark):
    texts = ['{"payload": "a \\"b\\""}', '{"payload":{"payload":"x"}}', '{"payload": "{}"}', '{"payload": 1.50}', '{"payload": [1, "payload"]}', '{"payload": null}', "{", '{"other": "payload"}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.p and json.loads(r.p) for r in df.select("i", payload_extract("t").alias("p")).orderBy("i").collect()]
    assert found == ['a "b"', {"payload": "x"}, "{}", 1.5, [1, "payload"], None, None, None]
