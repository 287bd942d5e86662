import gzip
import hashlib
import os

from docforge.llm import warc

BIG = "é<p>" * 400
ROWS = [(1, "http://a/1", BIG), (2, "http://a/ü\n2", BIG), (7, None, BIG), (3, "http://a/3", "small"), (4, "http://a/4", "small"), (5, "http://a/5", None),
        (6, "http://a/6", ""), (8, "http://a/8", "x" * 3_000_000), (9, "http://a/9", "twice" * 300), (9, "http://a/9", "twice" * 300),
        (-3, "http://a/-3", "negative id"), (None, "http://a/none", "no id")]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.selectExpr("*", "'own' AS shard", "'own' AS payload", "1 AS kind", "'own' AS digest")


def test_round_trip_with_small_files(spark, scratch):
    manifest = warc.write_archive(pages(spark, ROWS), f"{scratch}/a", shard_bytes=3000, file_bytes=100).collect()
    assert sum(f.records for f in manifest) == len(ROWS) and len(manifest) > 5
    found = warc.read_archive(spark, f"{scratch}/a").collect()
    assert len(found) == len(ROWS)
    texts = {i: html or "" for i, _, html in ROWS}
    for r in found:
        data = texts[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert r.payload == (None if r.record_type == "revisit" else data)
    revisits = sorted((r.page_id, r.refers_to) for r in found if r.record_type == "revisit")
    assert revisits == [(1, 7), (2, 7), (9, 9)]


def test_reruns_write_the_same_files(spark, scratch):
    contents = []
    for name, rows in (("a", ROWS), ("b", ROWS[::-1])):
        warc.write_archive(pages(spark, rows).repartition(3), f"{scratch}/{name}", shard_bytes=3000)
        files = sorted(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".warc.gz"))
        contents.append({f: open(f"{scratch}/{name}/{f}", "rb").read() for f in files if not f.startswith(".")})
    assert contents[0] == contents[1]
    first = gzip.decompress(next(iter(contents[0].values())))
    assert first.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_empty_table(spark, scratch):
    assert warc.write_archive(pages(spark, ROWS).limit(0), f"{scratch}/a").count() == 0
    assert warc.read_archive(spark, f"{scratch}/a").count() == 0


def test_ids_far_apart_are_spread_over_shards(spark, scratch):
    ids = [-2**63, *range(40), 2**62, 2**63 - 1]
    rows = [(i, "http://a/", f"{i} " * 50) for i in ids]
    manifest = warc.write_archive(pages(spark, rows), f"{scratch}/a", shard_bytes=600).collect()
    assert len(manifest) > 5 and max(f.records for f in manifest) < 15
    assert sorted(r.page_id for r in warc.read_archive(spark, f"{scratch}/a").collect()) == ids
