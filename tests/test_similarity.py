import random

from pyspark.sql import functions as F
from docforge.operators.components import component_table


def brute_pairs(sets, t):
    out = {}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = set(sets[a]), set(sets[b])
            if x and y:
                j = len(x & y) / len(x | y)
                if j >= t - 1e-12:
                    out[(a, b)] = j
    return out


def random_sets(n, seed):
    rnd = random.Random(seed)
    base = [rnd.sample(range(40), 12) for _ in range(6)]
    sets = {}
    for i in range(n):
        s = list(rnd.choice(base))
        for _ in range(rnd.randint(0, 3)):
            s[rnd.randrange(len(s))] = rnd.randrange(40)
        sets[i] = [f"w{v}" for v in s]
    return sets


def test_components_equal_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e if e[0] != e[1]}
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g}
    df = spark.createDataFrame(edges, "src int, dst int")
    got = {r["node"]: (r["component"], r["size"]) for r in component_table(df).collect()}
    assert got == want
