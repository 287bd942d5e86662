import random
import re

import pytest
from documents import documents, kept

from docforge.llm import source_mixing


def shared_out(sizes, weights, most=3):
    """Targets by sharing out the excess again and again."""
    total, stopped = sum(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in stopped]
        rest = total - sum(most * sizes[i] for i in stopped)
        weight = sum(weights[i] for i in free)
        target = [most * sizes[i] if i in stopped else rest * weights[i] / weight for i in range(len(sizes))]
        above = {i for i in free if target[i] > most * sizes[i]}
        if not above:
            return target
        stopped |= above


def test_targets_share_the_excess_until_none_is_above(spark):
    rng = random.Random(2)
    for case in range(4):
        sizes = [rng.choice([0, 5, 40, 1000, 20_000]) for _ in range(9)] + [50_000]
        weights = [i % 3 + 1 for i in range(10)]
        table = spark.createDataFrame([(f"s{i}", s, w) for i, (s, w) in enumerate(zip(sizes, weights))],
                                      "source string, source_size bigint, weight int")
        found = {r.source: r.target for r in source_mixing.weighted_targets(table).collect()}
        assert [found[f"s{i}"] for i in range(10)] == pytest.approx(shared_out(sizes, weights)), case


def test_mix_reaches_the_targets_of_every_source(spark):
    rng = random.Random(4)
    sources = ["a", "B", None, "é", "a", "a", "a", "tiny"]
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), sources[i % 8] if i % 8 != 7 or i < 40 else "a") for i in range(1200)]
    rows += [(5000, None, "a"), (5001, "", "only empty"), (5002, " \t\n", "a")]
    docs = documents(spark, rows)
    docs.write.parquet(folder := f"{spark.conf.get('spark.checkpoint.dir')}/mix-{rng.random()}/documents.parquet")
    base = folder.removesuffix("/documents.parquet")
    found = source_mixing.document_mix(spark, base).collect()
    assert len(found) == len(rows)
    texts, taken, target = {r[0]: r[1] for r in rows}, {}, {}
    for r in found:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    order = sorted((s for s in target if s is not None), key=lambda s: s.encode()) + [None]
    sizes = {r.source: r.source_size for r in found}
    assert [target[s] for s in order] == pytest.approx(shared_out([sizes[s] for s in order], [i % 3 + 1 for i in range(len(order))]))
    assert all(abs(taken[s] - target[s]) <= max(0.02 * target[s], 20) for s in target), (taken, target)
    assert sorted(found) == sorted(source_mixing.document_mix(spark, base).collect())


def test_mix_repeats_rows_with_all_columns(spark):
    docs = documents(spark, [(1, "a b c", "x"), (2, "a b", "y"), (2, "a b", "y"), (3, None, None), (None, "q", "z")], extra=True)
    ids = [i for i, _ in kept(source_mixing.mix_sources(docs))]
    assert ids.count(3) == 1 and all(ids.count(i) <= 6 for i in (1, 2, None))


def test_empty_table(spark):
    assert source_mixing.mix_sources(documents(spark, [])).count() == 0
