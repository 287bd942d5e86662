"""Late files, daily fetches, new fields, bare and lost records over small invented logs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from docforge.plans import daily_fetch, jobs, lost_changes, new_fields
from docforge.plans.candidates import attachment_requests, candidate_index
from docforge.plans.log_reports import quarantine, replay_dedup, route_records
from docforge.runtime import path_names
from docforge.sinks.documents import read_live
from tests.records import BASE_TS, envelope, frame, job_row, record, user_row

STORE = "path string, content binary, last_modified timestamp"
DAY = dt.timedelta(days=1)


def asks(paths, every=1):
    """One candidate change a path, ``every`` seconds apart."""
    return [record(i * every, envelope("user_app", "c", user_row(i, p)), topic="shop.portal.user_app") for i, p in enumerate(paths)]


def test_daily_runs_equal_one_run(spark, scratch):
    paths = ["a", "b", "a", "c", "b", "../x", "a", "c", "b"]
    log = frame(spark, asks(paths, every=40_000))
    store = spark.createDataFrame([("a", b"A", BASE_TS - DAY), ("b", b"\xff", BASE_TS + 2 * DAY), ("d", b"D", BASE_TS)], STORE)
    requests = attachment_requests(log)
    row = lambda df: sorted(tuple(r) for r in df.collect())
    whole = row(daily_fetch.run_fetches(requests, store, f"{scratch}/whole", 0))
    days, parts = sorted({r[0] for r in whole}), []
    for run, day in enumerate(days):
        for _ in range(2):
            actions = daily_fetch.run_fetches(requests.where(F.to_date("timestamp") == F.lit(day)), store, f"{scratch}/daily", run)
        parts += row(actions)
    assert sorted(parts) == whole and {r[3] for r in whole} == {"fetch", "reuse", "missing"}
    for name in ("whole", "daily"):
        assert row(daily_fetch.fetched_texts(spark, f"{scratch}/{name}").select("path", "text", "error")) == [("a", "A", None), ("b", None, "corrupt")]


def test_new_fields_get_the_type_of_their_values(spark):
    values = {"whole": [1, -5], "part": [3, 4.5], "mixed": [3, "4"], "flag": [True, False], "none": [None, None], "big": [2**70, 1],
              "list": [[1, 2], None], "Title": ["x", "y"], "exp": [1e30, 2]}
    rows = [record(i, envelope("job", "c", job_row(i, **{k: v[i] for k, v in values.items()}))) for i in range(2)]
    rows += [record(2, envelope("job", "c", job_row(2, gone=1))), record(3, envelope("job", "d", None, job_row(2, gone=1)))]
    log = frame(spark, rows)
    found = new_fields.live_new_fields(log)
    types = {r.field: r.type for r in found.collect()}
    assert types == {"whole": "bigint", "part": "double", "mixed": "string", "flag": "boolean", "none": "string", "big": "double",
                     "list": "string", "Title": "string", "exp": "double"}
    texts = {(r.job_id, r.field): r.value for r in found.collect()}
    assert texts[0, "whole"] == "1" and texts[0, "list"] == "[1,2]" and texts[1, "list"] is None and texts[1, "mixed"] == "4"
    wide = {r.job_id: r for r in new_fields.index_with_new_fields(jobs.job_index(log), found).collect()}
    assert wide[1].whole == -5 and wide[1].part == 4.5 and wide[0].flag is True and wide[0]["Title_2"] == "x" and wide[0].title == "Night Baker"


def test_bare_records_are_recovered_once(spark, scratch):
    bare = lambda offset, *args: record(offset, envelope("job", *args), wrapped=False)
    rows = [record(0, envelope("job", "c", job_row(1))), bare(1, "u", job_row(1, title="Chef")), record(2, envelope("job", "c", job_row(2))),
            bare(3, "d", None, job_row(2)), bare(4, "c", job_row(3)), bare(5, "c", job_row(4)), record(6, envelope("job", "u", job_row(4, title="New"))),
            record(7, raw=b'{"source":'), record(8, raw=b'{"other": 1}')]
    log, store = frame(spark, rows), spark.createDataFrame([], "path string, content binary")
    found = {r.id: (r.action, r.offset) for r in lost_changes.recover_bare_records(log, store, scratch).collect()}
    assert found == {1: ("replace", 1), 2: ("remove", None), 3: ("insert", 4)}
    due = jobs.job_index(lost_changes.wrap_bare_records(log))
    repaired = read_live(spark, f"{scratch}/job")
    assert lost_changes.index_actions(repaired, due, "job_id").collect() == []
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == [7, 8]


def test_recovered_indexes_equal_those_of_a_log_with_all_wrappers(spark, scratch, monkeypatch):
    rng, rows = random.Random(5), [record(900, None), record(901, raw=b"no JSON"), record(902, raw=b'{"payload": null, "source": {}}')]
    for offset in range(120):
        op, number, wrapped = rng.choice("ccuurd"), rng.choice([None, 1, 2, 3, 4, 5, 6, 2**40]), rng.random() < 0.7
        job = rng.random() < 0.5
        row = job_row(number, title=f"Cook {offset}") if job else user_row(number, rng.choice([None, "", "a", "b", "bad", "none"]))
        images = (None, row) if op == "d" else (row, None)
        table = "job" if job else "user_app"
        rows += [record(offset, envelope(table, op, *images), topic=f"shop.portal.{table}", wrapped=wrapped)] * rng.choice([1, 1, 2])
    log = frame(spark, rows)
    store = spark.createDataFrame([("a", b"Baker"), ("b", b"Night cook"), ("bad", b"\xff")], "path string, content binary")
    wrap, looked_at = lost_changes.wrap_bare_records, []
    monkeypatch.setattr(lost_changes, "wrap_bare_records", lambda some: looked_at.append(some.count()) or wrap(some))
    actions = lost_changes.recover_bare_records(log, store, scratch).collect()
    listed = lambda df: sorted(str(r) for r in df.select(*sorted(df.columns)).collect())
    whole, place = wrap(log), ["partition", "offset", "document"]
    for name, key, index in (("job", "job_id", jobs.job_index), ("user_app", "user_id", lambda some: candidate_index(some, store))):
        before, after = ({r[key]: r for r in index(some).select(key, *place).collect()} for some in (log, whole))
        assert listed(read_live(spark, f"{scratch}/{name}")) == listed(index(whole))
        due = {(i, *(after[i][1:] if i in after else [None] * 3)) for i in before.keys() | after.keys()
               if i not in before or i not in after or before[i].offset != after[i].offset}
        assert due and {(r.id, r.partition, r.offset, r.document) for r in actions if r.collection == name} == due
    rejects = [quarantine(route_records(some, keep_value=True)) for some in (log, whole)]
    assert listed(spark.read.parquet(f"{scratch}/quarantine").drop("batch_id")) == listed(rejects[1])
    assert looked_at == [rejects[0].count()] and looked_at[0] < log.count() / 2


def test_lost_changes_are_told_apart(spark):
    one, two = job_row(1), job_row(1, title="Chef")
    rows = [envelope("job", "u", one, one), envelope("job", "u", two, one), envelope("job", "u", one, one, ts_ms=1709251200001), envelope("job", "c", one),
            envelope("job", "d", None, one), envelope("job", "u", one, None), envelope("job", "c", job_row(2)),
            envelope("job", "u", job_row(2, level=None), job_row(2)), envelope("job", "c", {"title": "no id"})]
    log = frame(spark, [record(i, r) for i, r in enumerate(rows)] + [record(20, rows[1])])
    found = {r.offset: (r.loss, r.last_offset) for r in lost_changes.lost_changes(log).collect()}
    assert found == {0: ("start", None), 2: ("update", 1), 3: ("delete", 2), 5: ("create", 4)}
