"""Benchmark decontamination by greedy string tiling.

A document and a test item become a candidate pair when they share a seed of five words, or the
whole item if that is shorter.  In scripts that put no spaces between words, each letter is a word.
The pair is then tiled: the longest matches that do not overlap are marked again and again,
found by running Karp-Rabin hashes over the words not marked yet (Wise, "Neweyes", SIGCSE
1996).  A document leaks an item when the tiles cover enough of the item's words, in
whatever order they stand.

Test items are shipped to the tasks in blocks of bounded size, and every block is held
against all documents; the documents themselves are never shuffled.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.sources.tables import table

#: Words of a shared seed, fewest words of a tile, and share of an item's words that makes a leak.
SEED_WORDS, TILE_WORDS, COVERAGE = 5, 3, 0.8

#: Characters of test items that are shipped to the tasks at once.
BLOCK_CHARS = 16_000_000

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Letters of scripts written without spaces: Thai to Burmese, Khmer, Chinese and Japanese.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
SPACED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))

LEAKS = "array<struct<item_id: bigint, coverage: double, tiles: array<struct<item_word: int, text_word: int, words: int>>>>"


class Tile(NamedTuple):
    item_word: int
    text_word: int
    words: int


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation and white space separate them, and unspaced letters stand alone."""
    text = text or ""
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", text)
    return text.lower().encode("utf-8", "replace").translate(SPACED).split()


def _scan(item: list[int], text: list[int], free_item: list[bool], free_text: list[bool], size: int) -> list[Tile]:
    """Maximal matches of at least ``size`` unmarked words, by rolling hashes of that many words."""
    base, modulus = 1_000_003, (1 << 61) - 1
    top = pow(base, size - 1, modulus)

    def windows(words: list[int], free: list[bool]) -> Iterator[tuple[int, int]]:
        value = run = 0
        for end, word in enumerate(words):
            if not free[end]:
                value = run = 0
                continue
            if run == size:
                value = (value - words[end - size] * top) % modulus
            else:
                run += 1
            value = (value * base + word) % modulus
            if run == size:
                yield value, end - size + 1

    where: dict[int, list[int]] = {}
    for value, at in windows(item, free_item):
        where.setdefault(value, []).append(at)
    found = []
    for value, t in windows(text, free_text):
        for i in where.get(value, ()):
            if i and t and free_item[i - 1] and free_text[t - 1] and item[i - 1] == text[t - 1]:
                continue  # inside a match that began earlier
            n = 0
            while i + n < len(item) and t + n < len(text) and free_item[i + n] and free_text[t + n] and item[i + n] == text[t + n]:
                n += 1
            if n >= size:
                found.append(Tile(i, t, n))
    return found


def greedy_tiles(item: list[int], text: list[int], least: int = TILE_WORDS) -> list[Tile]:
    """Cover an item with the longest matches first; no word of either side is used twice."""
    free_item, free_text = [True] * len(item), [True] * len(text)
    tiles: list[Tile] = []
    size = max(least, len(item) // 2)
    while True:
        found = sorted(_scan(item, text, free_item, free_text, size), key=lambda m: (-m.words, m.item_word, m.text_word))
        cut = False
        for i, t, n in found:
            if all(free_item[i : i + n]) and all(free_text[t : t + n]):
                free_item[i : i + n] = free_text[t : t + n] = [False] * n
                tiles.append(Tile(i, t, n))
            else:
                cut = True
        if cut:
            continue  # what a longer tile has left of these matches may still be long enough
        if size == least:
            return tiles
        size = max(least, size // 2)


def _rolled(ids: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` word numbers."""
    value = np.zeros(max(0, len(ids) - size + 1), np.uint64)
    for j in range(size):
        value = value * BASE + ids[j : j + len(value)]
    return value ^ (value >> np.uint64(29))


class ItemBlock:
    """Test items, indexed by the hashes of their seeds.

    An item of fewer words than a seed is a seed by itself.  Items of fewer than ``TILE_WORDS``
    words are left out: no tile is that short, as such words stand in many texts by chance.
    """

    FILTER_BITS = 22

    def __init__(self, rows: list[tuple[int, str]], seed_words: int = SEED_WORDS):
        self.numbers: dict[bytes, int] = {}
        self.items: list[tuple[int, list[int]]] = []
        #: Items by seed, for each length of seeds.
        self.seeds: dict[int, dict[int, list[int]]] = {}
        for item_id, text in rows:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            if len(ids) >= TILE_WORDS:
                size = min(seed_words, len(ids))
                for seed in set(_rolled(np.array(ids, np.uint64), size).tolist()):
                    self.seeds.setdefault(size, {}).setdefault(seed, []).append(len(self.items))
                self.items.append((item_id, ids))
        self.known = {size: np.zeros(1 << self.FILTER_BITS, bool) for size in self.seeds}
        for size, seeds in self.seeds.items():
            self.known[size][self._slot(np.array(list(seeds), np.uint64))] = True

    def _slot(self, seeds: np.ndarray) -> np.ndarray:
        return (seeds * BASE) >> np.uint64(64 - self.FILTER_BITS)

    def leaks(self, text: str | None, coverage: float) -> list[dict]:
        """Items of which the text covers at least ``coverage``."""
        number = self.numbers.get
        ids = np.array([number(w, 0) for w in words_of(text)], np.uint64)
        places: dict[int, list[int]] = {}
        for size, items in self.seeds.items():
            seeds = _rolled(ids, size)
            for at in np.flatnonzero(self.known[size][self._slot(seeds)]).tolist():
                for item in items.get(int(seeds[at]), ()):
                    places.setdefault(item, []).append(at)
        found = []
        for item, starts in places.items():
            item_id, words = self.items[item]
            # Only words within an item's length of a seed can belong to the same passage.
            near = np.zeros(len(ids) + 1, np.int64)
            np.add.at(near, np.maximum(np.array(starts) - len(words), 0), 1)
            np.add.at(near, np.minimum(np.array(starts) + 2 * len(words), len(ids)), -1)
            kept = np.flatnonzero(np.cumsum(near[:-1]) > 0)
            gaps = np.flatnonzero(np.diff(kept) > 1) + 1
            region = np.insert(ids[kept].astype(np.int64), gaps, 0).tolist()
            at = np.insert(kept, gaps, -1).tolist()
            tiles = greedy_tiles(words, region)
            share = sum(t.words for t in tiles) / len(words)
            if share >= coverage:
                spans = [{"item_word": t.item_word, "text_word": at[t.text_word], "words": t.words} for t in sorted(tiles)]
                found.append({"item_id": item_id, "coverage": share, "tiles": spans})
        return found


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of bounded size; null texts are left out."""
    block, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").distinct().toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaked_items(text: Column, block: ItemBlock, spark: SparkSession, coverage: float = COVERAGE) -> Column:
    """The items of one block that a text leaks, each with its coverage and tiles."""
    shipped = spark.sparkContext.broadcast(cloudpickle.dumps(block))

    @F.pandas_udf(LEAKS)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = pickle.loads(shipped.value)
        for texts in batches:
            yield pd.Series([items.leaks(x, coverage) for x in texts])

    return leaks(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``(doc_id, item_id, coverage, tiles)`` for every document that leaks a test item.

    ``tiles`` holds, in the item's order, where each run of words stands in the item and in the
    document.  Null and empty texts leak nothing; an empty benchmark gives an empty result.
    Repeated rows of a document are each reported.
    """
    spark = docs.sparkSession
    parts = [
        docs.select("doc_id", F.explode(leaked_items(F.col("text"), ItemBlock(rows), spark, coverage)).alias("leak"))
        .select("doc_id", "leak.*")
        for rows in item_blocks(benchmark)
    ]
    schema = docs.select("doc_id").schema.simpleString()[7:-1].replace(":", " ", 1)
    empty = spark.createDataFrame([], f"{schema}, item_id bigint, coverage double, {LEAKS[LEAKS.index('tiles'):-2].replace(':', ' ', 1)}")
    return reduce(DataFrame.unionByName, parts) if parts else empty


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` that leak no test item, with all their columns."""
    for rows in item_blocks(benchmark):
        docs = docs.where(F.size(leaked_items(docs["text"], ItemBlock(rows), docs.sparkSession, coverage)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item's words, with the items and how much of them is covered."""
    return find_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
