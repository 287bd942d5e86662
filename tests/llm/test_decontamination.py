import random

from documents import documents, kept

from docforge.llm import decontamination
from docforge.llm.decontamination import ItemBlock, greedy_tiles

ITEM = "the quick brown fox jumps over a lazy dog while seven wise owls watch from their tall old oak tree"


def longest_first(item, text, least):
    """Greedy tiling by comparing all places."""
    used_item, used_text, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while (i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]
                       and i + n not in used_item and t + n not in used_text):
                    n += 1
                best = max(best, (n, -i, -t))
        n, i, t = best[0], -best[1], -best[2]
        if n < least:
            return sorted(tiles)
        tiles.append((i, t, n))
        used_item |= set(range(i, i + n))
        used_text |= set(range(t, t + n))


def test_tiles_cover_as_much_as_comparing_all_places():
    rng = random.Random(1)
    for _ in range(300):
        item = [rng.randint(1, 9) for _ in range(rng.randint(5, 30))]
        text = [rng.randint(1, 9) for _ in range(10)] + item[len(item) // 2 :] + [0] + item[: len(item) // 2]
        tiles = greedy_tiles(item, text, 3)
        used = [i for t in tiles for i in range(t.item_word, t.item_word + t.words)]
        assert len(used) == len(set(used)) and all(item[a : a + n] == text[b : b + n] for a, b, n in tiles)
        assert max(t.words for t in tiles) == max(n for _, _, n in longest_first(item, text, 3)[:] or [(0, 0, 0)])


def test_reordered_passages_are_leaks_and_parts_are_not(spark):
    words = ITEM.split()
    rows = [
        (1, "before " + ITEM.upper() + ", after"), (2, " ".join(words[10:] + ["and"] + words[:10])), (3, " ".join(words[:9])),
        (4, None), (5, ""), (6, "filler " * 60_000 + ITEM), (7, " ".join(sorted(words))), (1, "another text of this id"), (None, ITEM),
    ]
    benchmark = spark.createDataFrame([(0, ITEM), (0, ITEM), (1, None), (2, ""), (3, "too short"), (5, "."), (4, "one two three four five six")],
                                      "item_id bigint, text string")
    docs = documents(spark, rows, extra=True)
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=str) == [(1, 0), (2, 0), (6, 0), (None, 0)]
    tiles = {r.doc_id: [tuple(t) for t in r.tiles] for r in found}
    assert tiles[6] == [(0, 60_000, len(words))] and tiles[2] == [(0, 11, 10), (10, 0, len(words) - 10)]
    assert [i for i, _ in kept(decontamination.drop_leaks(docs, benchmark))] == [1, 3, 4, 5, 7]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_blocks_of_items_give_the_same_leaks(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    blocks = list(decontamination.item_blocks(benchmark, block_chars=4000))
    assert len(blocks) > 1
    whole = decontamination.find_leaks(docs, benchmark).select("doc_id", "item_id").collect()
    texts = docs.select("doc_id", "text").collect()
    parts = [(r.doc_id, leak["item_id"]) for rows in blocks for block in [ItemBlock(rows)] for r in texts for leak in block.leaks(r.text, 0.8)]
    assert whole and sorted(map(tuple, whole)) == sorted(parts)


def test_short_and_unspaced_items_are_found_whole():
    # Made up for the test.
    items = {1: "seven wise owls", 2: "who wrote it down?", 3: "昨天晚上城里新开了一座博物馆", 4: "two words", 5: "ตลาดเปิดทุกวัน"}
    block = ItemBlock(list(items.items()))
    found = lambda text: sorted(leak["item_id"] for leak in block.leaks(text, 0.8))
    assert found("There sat SEVEN wise, owls; two words.") == [1]
    assert found("seven owls, wise. who wrote down it") == found("") == found(None) == []
    assert found("Ask who wrote it down") == [2]
    assert found("听说昨天晚上城里新开了一座博物馆，大家很高兴") == [3] and found("昨天城里开了博物馆") == []
    assert found("ที่นี่ตลาดเปิดทุกวันนะ") == [5]


def test_leaks_equal_a_search_without_seeds():
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh")
    items = [(i, " ".join(word() for _ in range(rng.randint(3, 14)))) for i in range(40)]
    block = ItemBlock(items)
    for _ in range(150):
        text = [word() for _ in range(40)]
        for _, item in rng.sample(items, 2):
            words = item.split()
            cut = rng.randrange(len(words))
            text[5:5] = words[cut:] + ["z"] + words[:cut]
        leaks = {leak["item_id"]: leak["coverage"] for leak in block.leaks(" ".join(text), 0.8)}
        joined = f" {' '.join(text)} "
        for i, item in items:
            words, size = item.split(), min(5, len(item.split()))
            seeded = any(f" {' '.join(words[a:a + size])} " in joined for a in range(len(words) - size + 1))
            # Tiles may only lie within an item's length of a seed, which a far-off repeat does not.
            covered = sum(n for _, _, n in longest_first(words, text, 3)) / len(words)
            assert (i in leaks) <= seeded
            if covered == 1 and f" {item} " in joined:
                assert leaks[i] == 1
