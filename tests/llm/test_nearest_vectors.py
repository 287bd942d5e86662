import numpy as np
from pyspark.sql import functions as F

from docforge.llm import nearest_vectors as nv

SCHEMA = "vec_id bigint, embedding array<float>, label int, block string, score string"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 0, "b", "s") for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def exact(vectors, query, count):
    v = np.array(vectors, np.float32).astype(float)
    apart = np.sqrt(((v - v[query]) ** 2).sum(axis=1))
    return [(int(i), float(apart[i])) for i in np.lexsort((np.arange(len(v)), apart)) if i != query][:count]


def answers(rows):
    found = {}
    for r in sorted(rows.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_recall_against_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK_ROWS", 700)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((5, 16)) * 3
    vectors = np.concatenate([rng.standard_normal((1500, 16)), centres[rng.integers(0, 5, 1500)] + rng.standard_normal((1500, 16)) * 0.1])
    found = answers(nv.nearest_vectors(table(spark, vectors.tolist()).repartition(3), F.col("vec_id") % 60 == 0, dimensions=16))
    assert sorted(found) == list(range(0, 3000, 60))
    hits = 0
    for query, best in found.items():
        expected = exact(vectors, query, 10)
        hits += len({i for i, _ in best} & {i for i, _ in expected})
        assert [s for _, s in best] == sorted(s for _, s in best)
        assert all(abs(s - dict(exact(vectors, query, 3000))[i]) < 1e-9 for i, s in best)
    assert hits >= 0.9 * 10 * len(found)


def test_embeddings_reach_the_recall(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").collect()
    vectors, ids = [r.embedding for r in rows], [r.vec_id for r in rows]
    found = answers(nv.embedding_neighbours(spark, f"{data_dir}/sf0.01"))
    share = [len({i for i, _ in best} & {ids[i] for i, _ in exact(vectors, ids.index(q), 10)}) / 10 for q, best in found.items()]
    assert len(found) == sum(i % 100 == 0 for i in ids) and np.mean(share) >= 0.9


def test_copies_ties_and_few_candidates(spark):
    vectors = [[1, 0], [1, 0], [0, 1], [1, 0], [-1, 0]]
    found = answers(nv.nearest_vectors(table(spark, vectors), F.col("vec_id") == 0, dimensions=2))
    assert found == {0: [(1, 0.0), (3, 0.0), (2, 2 ** 0.5), (4, 2.0)]}
    found = answers(nv.nearest_vectors(table(spark, [[1, 1]] * 50), F.col("vec_id") == 7, 3, dimensions=2))
    assert found == {7: [(0, 0.0), (1, 0.0), (2, 0.0)]}


def test_vectors_that_take_no_part(spark):
    odd = [None, [0, 0], [1, None], [1, float("nan")], [float("inf"), 1], [1, 2, 3], [], [3, 4], [3, 5], [1e30, 1]]
    rows = table(spark, odd, [100, 200, 300, 400, 500, 600, 700, 0, None, 5])
    found = answers(nv.nearest_vectors(rows, F.col("vec_id") % 100 == 0, dimensions=2))
    assert [i for i, _ in found.pop(0)] == [None, 5] and not found


def test_repeated_ids_answer_for_each_row_and_empty_tables(spark):
    rows = table(spark, [[1, 0], [1, 0], [5, 5]], [0, 0, 1])
    got = sorted(tuple(r) for r in nv.nearest_vectors(rows, F.col("vec_id") == 0, 1, dimensions=2).collect())
    assert got == [(0, 1, 0, 0.0), (0, 1, 0, 0.0)]
    assert nv.nearest_vectors(table(spark, []), F.col("vec_id") == 0, dimensions=2).collect() == []
    assert nv.nearest_vectors(table(spark, [[1, 0]]), F.col("vec_id") == 0, dimensions=2).collect() == []
