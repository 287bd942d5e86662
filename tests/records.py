"""Builders of change records for tests.  All names, ids and texts are made up."""

from __future__ import annotations

import datetime as dt
import json

from docforge.schemas import RECORD_SCHEMA

BASE_TS = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def envelope(table, op, after=None, before=None, ts_ms=1709251200000, db="portal", extra=None):
    payload = {
        "before": before,
        "after": after,
        "source": {"db": db, "table": table, "ts_ms": ts_ms},
        "op": op,
        "ts_ms": ts_ms + 5,
        "transaction": None,
    }
    payload.update(extra or {})
    return payload


def job_row(job_id, title="Night Baker", description="Bake the bread, 5 days a week.", **fields):
    row = {
        "job_id": job_id,
        "user_id": fields.pop("user_id", 7),
        "title": title,
        "description": description,
        "create_date": 19723,
        "update_date": fields.pop("update_date", "2024-01-01T00:00:07Z"),
    }
    row.update(fields)
    return row


def user_row(user_id, path, email="someone@example.com"):
    return {"user_id": user_id, "first_name": "Ana", "last_name": "Lima", "email": email, "resume_path": path}


def record(offset, payload=None, *, topic="shop.portal.job", partition=0, raw=None, key=b"k", wrapped=True):
    if raw is not None:
        value = raw
    elif payload is None:
        value = None
    else:
        body = {"schema": {"type": "struct"}, "payload": payload} if wrapped else payload
        value = json.dumps(body).encode()
    ts = BASE_TS + dt.timedelta(seconds=offset)
    return (key, value, topic, partition, offset, ts, 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)
