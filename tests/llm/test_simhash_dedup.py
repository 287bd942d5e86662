import random

import numpy as np
import pytest
import xxhash
from documents import documents, kept

from docforge.llm import simhash_dedup


def groups(prints, radius):
    """Smallest member that each fingerprint reaches, over all pairs."""
    values = np.array(prints, np.int64)
    near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= radius
    label = values.copy()
    while True:
        new = np.where(near, label[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (new == label).all():
            return dict(zip(prints, label.tolist()))
        label = new


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "a B c d e f g a b c d".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.simhash("a  B\tc d\ne f g A b c d ", 4) % (1 << 64) == expected
    assert simhash_dedup.simhash("One two", 4) % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash_dedup.simhash(" \n", 4) == simhash_dedup.simhash(None, 4) == 0


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_every_pair_within_the_radius_meets_under_a_mask(radius):
    rng, masks = random.Random(3), simhash_dedup.covering_masks(radius)
    for _ in range(3000):
        difference = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(difference & m == 0 for m in masks)


@pytest.mark.parametrize("tile", [8, 1024])
def test_links_connect_what_all_pairs_would(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash_dedup, "TILE", tile)
    rng, prints = random.Random(5), set()
    for _ in range(6):  # clouds of fingerprints, wider than the radius
        centre = rng.getrandbits(63)
        for _ in range(60):
            prints.add(centre ^ sum(1 << bit for bit in rng.sample(range(20), rng.randint(0, 7))))
    prints = sorted(prints)
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id bigint, fp bigint")
    found = {r.fp: r.group_fp for r in simhash_dedup.near_groups(rows, 4).collect()}
    assert found == groups(prints, 4)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(4, text), (3, text + " more"), (9, "short one"), (5, None), (6, ""), (6, ""), (None, "no id"), (8, "long " * 60_000)]
    found = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(documents(spark, rows)).collect()}
    assert found == {4: 3, 3: 3, 9: 9, 5: 5, 6: 5, None: None, 8: 8}
    left = kept(simhash_dedup.drop_near_duplicates(documents(spark, rows, extra=True)))
    assert sorted((i for i, _ in left), key=str) == [3, 5, 8, 9, None]


def test_empty_table(spark):
    assert simhash_dedup.drop_near_duplicates(documents(spark, [])).count() == 0
