"""Plain-Python versions of queries, computed straight from the Parquet tables."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

from docforge.functions.text import STOP_WORDS

STOP = set(STOP_WORDS)


def records(base):
    t = pq.read_table(f"{base}/change_log.parquet").to_pylist()
    seen, out = set(), []
    for r in t:
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        out.append(r)
    return out


def envelope(r):
    if r["value"] is None:
        return None
    try:
        doc = json.loads(r["value"].decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    p = doc.get("payload") if isinstance(doc, dict) else None
    return p if isinstance(p, dict) else None


def clean(text):
    if text is None:
        return None, [], ""
    words = re.findall(r"[a-z0-9_]+", text.lower())
    tc = [w for w in words if w not in STOP]
    toks = [w for w in tc if len(w) >= 2]
    return tc, toks, " ".join(toks)


def in32(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31


def live_jobs(base):
    """job_id -> tokens of the live job index."""
    latest = {}
    for r in records(base):
        p = envelope(r)
        if not p or "ddl" in p or p.get("op") not in ("c", "u", "r", "d"):
            continue
        src = p.get("source") or {}
        if src.get("db") != "portal" or src.get("table") != "job":
            continue
        img = p.get("before") if p["op"] == "d" else p.get("after")
        if not isinstance(img, dict) or not in32(img.get("job_id")):
            continue
        key = img["job_id"]
        pos = (r["offset"], r["partition"])
        if key not in latest or pos > latest[key][0]:
            latest[key] = (pos, p["op"], img)
    out = {}
    for key, (_, op, img) in latest.items():
        if op == "d":
            continue
        text = " ".join(x for x in (img.get("title"), img.get("description")) if x is not None)
        out[key] = {"tokens": clean(text)[1], "category": img.get("category"), "user_id": img.get("user_id")}
    return out


def job_documents_tokens(base):
    out = []
    for r in records(base):
        p = envelope(r)
        if not p or "ddl" in p or p.get("op") not in ("c", "u"):
            continue
        src = p.get("source") or {}
        after = p.get("after")
        if src.get("db") != "portal" or src.get("table") != "job" or not isinstance(after, dict):
            continue
        if not in32(after.get("job_id")):
            continue
        text = " ".join(x for x in (after.get("title"), after.get("description")) if x is not None)
        out.append(clean(text)[1])
    return out


def jaccard(a, b):
    a, b = set(a), set(b)
    return len(a & b) / len(a | b)
