import zlib

import numpy as np
from documents import documents, kept

from docforge.llm import byte_network, quality_classifier

LABELS = "doc_id bigint, quality int, toxic int"


def test_held_out_accuracy(spark, data_dir):
    scored = {r.doc_id: r for r in quality_classifier.document_quality(spark, f"{data_dir}/sf0.01").collect()}
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").collect()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in scored.items())
    held = [(scored[r.doc_id].predicted, r.quality) for r in labels if scored[r.doc_id].held_out]
    assert len(held) > 50 and np.mean([a == b for a, b in held]) >= 0.95


def test_score_equals_the_plain_network():
    net = byte_network._start(np.random.default_rng(1))
    scorer = byte_network.Scorer(net)
    for text in ("", "a", "abc é", "x" * 255, "word " * 77, "some words. " * 40):
        data = np.frombuffer(b"".join(byte_network.sample_chunks(text, 99, 99, 0)), np.uint8).reshape(-1, 2 * byte_network.HALF + byte_network.WIDTH - 1)
        units = np.maximum(byte_network._respond(net, data)[3] @ net.hidden + net.hidden_offset, 0).max(0)
        assert abs(scorer.score(text) - 1 / (1 + np.exp(-(units @ net.output + net.output_offset[0])))) < 1e-4


def test_without_both_labels_there_is_nothing_to_learn(spark):
    docs = documents(spark, [(0, "good"), (1, None), (2, ""), (2, ""), (None, "long " * 90_000)], extra=True)
    none = spark.createDataFrame([(1, None, 0)], LABELS)
    assert len(kept(quality_classifier.drop_low_quality(docs, none))) == 5
    bad = spark.createDataFrame([(i, 0, 0) for i in range(3)], LABELS)
    assert kept(quality_classifier.drop_low_quality(docs, bad)) == []
    assert quality_classifier.drop_low_quality(docs.limit(0), none).count() == 0
