"""Queries without reference SQL, checked against brute-force Python versions."""

import collections
import json

import pytest

from docforge.plans import jobs, log_reports, text_reports
from tests import brute


@pytest.fixture(scope="module")
def live(sf001):
    return brute.live_jobs(sf001)


def test_approx_distinct_jobs_daily_within_5_percent(spark, sf001):
    exact = collections.defaultdict(set)
    for r in brute.records(sf001):
        p = brute.envelope(r)
        if not p or "ddl" in p or (p.get("source") or {}).get("table") != "job":
            continue
        img = p.get("after") if isinstance(p.get("after"), dict) else p.get("before")
        ts = (p.get("source") or {}).get("ts_ms")
        if isinstance(img, dict) and img.get("job_id") is not None and ts is not None:
            import datetime as dt

            exact[dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).date()].add(img["job_id"])
    got = {r["day"]: r["jobs"] for r in log_reports.approx_distinct_jobs_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - len(exact[d])) <= 0.05 * len(exact[d]) for d in exact)


def test_payload_round_trip(spark, sf001):
    want = {}
    for r in brute.records(sf001):
        p = brute.envelope(r)
        doc = None
        if r["value"] is not None:
            try:
                doc = json.loads(r["value"].decode("utf-8"))
            except (UnicodeDecodeError, ValueError):
                doc = None
        want[(r["topic"], r["partition"], r["offset"])] = doc.get("payload") if isinstance(doc, dict) else None
        del p
    got = {(r["topic"], r["partition"], r["offset"]): (json.loads(r["payload"]) if r["payload"] is not None else None)
           for r in log_reports.cdc_payload_extract(spark, sf001).collect()}
    assert got == want


def test_saved_cleaner_round_trip(spark, sf001):
    first = text_reports.text_cleaner_fit_save(spark, sf001)
    again = text_reports.text_cleaner_fit_save(spark, sf001)
    assert first.exceptAll(again).count() == 0
    reloaded = text_reports.text_cleaner_reload_apply(spark, sf001)
    unsaved = text_reports.text_clean_corpus(spark, sf001)
    assert reloaded.exceptAll(unsaved).count() == 0 and unsaved.exceptAll(reloaded).count() == 0
