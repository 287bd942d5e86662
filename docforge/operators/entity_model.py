"""Named entities by a learned sequence model.

The model is a linear-chain conditional random field over words.  A word is described by its
lower-case form, its ends, its shape and the same of its neighbours; each description has a weight
for every tag, and so has each pair of neighbouring tags.  The best tags of a sentence are found
with the Viterbi algorithm.  Names that never occurred in training are found by their shape and by
the words around them.

Training runs where the passages are.  Every task learns from its share of them, starting from
common weights; Spark averages the weights of all tasks, and the next round starts from there.

All sentences of a batch are handled at once: they are sorted by length, so that step ``t`` of every
recursion works on the matrix of those that have a word ``t``.
"""

from __future__ import annotations

import math
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docforge.runtime import persist_cut

LABELS = ("SKILL", "ORG", "GPE", "ROLE", "PERSON")

#: Rows of the weight table (descriptions are hashed to them; a power of two), and neighbours that are looked at.
TABLE_ROWS, REACH = 1 << 17, 2
SIDES = 2 * REACH + 1

#: Most passages that one task learns from, and fewest where there are up to four tasks.
PASSAGES_PER_TASK, LEAST_PER_TASK = 20_000, 400

#: Characters of the texts that are searched for names at once, which bounds a task's memory.
CHARACTERS_AT_ONCE = 1 << 18

#: Words whose descriptions a task keeps, as most words come again.
MOST_DESCRIBED = 1 << 16

#: Rounds of averaging, and passes and step size in each round.
ROUNDS, PASSES, STEP = 3, 3, 0.2

#: Passages of one gradient step, and the pull of all weights towards zero.
STEP_PASSAGES, DECAY = 64, 1e-5

SENTENCE_END = re.compile(r"[.!?;]\s|\n")

ENTITY = "array<struct<start: int, end: int, label: string, text: string>>"


def tag_names(labels: tuple[str, ...]) -> list[str]:
    """Outside, then for each label the first word of a name and the words that go on with it."""
    return ["O", *(f"{part}-{label}" for label in labels for part in "BI")]


def allowed_pairs(tags: int) -> np.ndarray:
    """Which tag may follow which: a name goes on only after a word of the same label."""
    allowed = np.ones((tags, tags), bool)
    for inside in range(2, tags, 2):
        allowed[:, inside] = False
        allowed[[inside - 1, inside], inside] = True
    return allowed


def _cut(text: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words of a text, and where each begins and ends: runs of word characters, and every other one but white space."""
    characters = set(text)
    kinds = np.zeros(ord(max(characters, default=" ")) + 1, np.uint8)
    for character in characters:
        kinds[ord(character)] = 1 if re.match(r"\w", character) else 2 if re.match(r"\S", character) else 0
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = kinds[codes]
    inside, alone = np.concatenate([[False], kinds == 1, [False]]), kinds == 2
    begins = np.flatnonzero(alone | inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(alone | inside[1:-1] & ~inside[2:]) + 1
    places = np.flatnonzero(alone)
    spaced = np.insert(codes, np.concatenate([places, places + 1]), ord(" "))
    return spaced.tobytes().decode("utf-32-le", "surrogatepass").split(), begins, ends


@lru_cache(MOST_DESCRIBED)
def _descriptions(word: str) -> bytes:
    lower = word.lower()
    shape = re.sub(r"(.)\1+", r"\1", "".join("X" if c.isupper() else "x" if c.islower() else "9" if c.isdigit() else c for c in word[:40]))
    return struct.pack("=6I", *(zlib.crc32(f"{kind}{value}".encode("utf-8", "replace")) for kind, value in enumerate(
        (lower, lower[-3:], lower[-2:], lower[:3], shape, f"{shape}{min(len(word), 8)}"))))


class Words:
    """The words of some texts, cut into sentences."""

    def __init__(self, texts: list[str | None]):
        texts = [text or "" for text in texts]
        # White space ends words and sentences, so that all texts can be cut at once.
        joined = " ".join(texts)
        numbers: dict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        cut, begins, ends = _cut(joined)
        self.ids = np.array([numbers[word] for word in cut], np.int32)
        text_begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        #: Number of the text that each word stands in, and where in it the word begins and ends.
        self.text_of = (np.searchsorted(text_begins, begins, "right") - 1).astype(np.int32)
        self.begins, self.ends = ((x - text_begins[self.text_of]).astype(np.int32) for x in (begins, ends))
        known = b"".join(map(_descriptions, numbers))
        known = np.concatenate([np.frombuffer(known, np.uint32), np.arange(6, dtype=np.uint32)]).reshape(-1, 6)
        #: Rows of the weight table for each distinct word and for the end of a text, before they are moved for a side.
        self.known = (known * np.uint32(2_654_435_761) & np.uint32(TABLE_ROWS - 1)).astype(np.int32)
        bounds = np.searchsorted(begins, text_begins)
        starts = np.unique([*bounds, *np.searchsorted(begins, [m.end() for m in SENTENCE_END.finditer(joined)])]).astype(np.int64)
        starts = starts[starts < len(begins)]
        lengths = np.diff(starts, append=len(begins))
        order = np.argsort(-lengths, kind="stable")
        first, lengths = starts[order], lengths[order]
        #: Places of the sentences' first words, then of their second words and so on, longest sentence first.
        counts = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0))
        self.places = np.concatenate([first[:0], *(first[:n] + t for t, n in enumerate(counts))]).astype(np.int32)
        #: For each step, where its words stand among the places.
        self.steps = [slice(end - n, end) for n, end in zip(counts.tolist(), np.cumsum(counts).tolist())]
        # The numbers of the words, with ends of texts between those of different texts.
        self._spot = np.arange(len(self.ids), dtype=np.int32) + REACH * (self.text_of + 1)
        self._numbers = np.full(len(self.ids) + REACH * (len(texts) + 1), len(numbers), np.int32)
        self._numbers[self._spot] = self.ids

    def near(self, side: int) -> np.ndarray:
        """Number of the word at one side of each word; the number after the last stands for the end of a text."""
        return self._numbers[self._spot + (side - REACH)]


def moved(rows: np.ndarray, side: int) -> np.ndarray:
    """Rows of the weight table for words at one side."""
    return (rows + (side + 1) * 40_503_777) & (TABLE_ROWS - 1)


@dataclass
class EntityModel:
    """Weights of descriptions and of neighbouring tags."""

    labels: tuple[str, ...]
    weights: np.ndarray
    pairs: np.ndarray

    @classmethod
    def blank(cls, labels: tuple[str, ...] = LABELS) -> EntityModel:
        tags = len(tag_names(labels))
        return cls(labels, np.zeros((TABLE_ROWS, tags), np.float32), np.zeros((tags, tags), np.float32))

    def scores(self, words: Words) -> np.ndarray:
        """The weight of every tag for every word."""
        total = np.zeros((len(words.ids), self.pairs.shape[0]), np.float32)
        for side in range(SIDES):
            rows = moved(words.known, side)
            weights = self.weights.take(rows[:, 0], axis=0)
            for column in rows.T[1:]:
                weights += self.weights.take(column, axis=0)
            total += weights.take(words.near(side), axis=0)
        return total

    def best_tags(self, words: Words) -> np.ndarray:
        """The most probable tags of each sentence (Viterbi)."""
        scores = np.ascontiguousarray(self.scores(words).take(words.places, axis=0).T)
        pairs = np.where(allowed_pairs(len(scores)), self.pairs, -np.inf).astype(np.float32)
        # The first words of names, and words outside, may follow all tags; the others only two.
        free = [0, *range(1, len(scores), 2)]
        for t, here in enumerate(words.steps):
            if t == 0:
                scores[2::2, here] = -np.inf
                continue
            before = scores[:, words.steps[t - 1]][:, :here.stop - here.start]
            scores[free, here] += (before[:, None] + pairs[:, free, None]).max(axis=0)
            for inside in range(2, len(scores), 2):
                scores[inside, here] += (before[inside - 1:inside + 1] + pairs[inside - 1:inside + 1, inside, None]).max(axis=0)
        # Which tag led to the best one is looked up on the way back, for that one alone.
        tags, after = np.zeros(len(words.ids), np.int64), np.zeros(0, np.int64)
        for here in reversed(words.steps):
            through = scores[:, here]
            through[:, :len(after)] += pairs[:, after]
            after = through.argmax(axis=0)
            tags[words.places[here]] = after
        return tags

    def gradient(self, words: Words, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How the log-probability of the ``gold`` tags changes with each word's scores and with the pairs."""
        scores = self.scores(words).take(words.places, axis=0)
        allowed = allowed_pairs(scores.shape[1])
        pairs = np.where(allowed, np.exp(self.pairs), 0.0)
        local = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
        ahead, back = np.zeros(scores.shape), np.ones(scores.shape)
        before = [slice(last.start, last.start + here.stop - here.start) for last, here in pairwise(words.steps)]
        for t, here in enumerate(words.steps):
            new = local[here] * (allowed[0] if t == 0 else ahead[before[t - 1]] @ pairs)
            ahead[here] = new / new.sum(axis=1, keepdims=True)
        expected = np.zeros(pairs.shape)
        for last, here in zip(reversed(before), reversed(words.steps)):
            after = local[here] * back[here]
            new = after @ pairs.T
            back[last] = new / new.sum(axis=1, keepdims=True)
            share = 1 / np.einsum("ni,ij,nj->n", ahead[last], pairs, after)
            expected += pairs * ((ahead[last] * share[:, None]).T @ after)
        chance = ahead * back
        chance /= chance.sum(axis=1, keepdims=True)
        error = np.empty(chance.shape)
        error[words.places] = -chance
        error[np.arange(len(gold)), gold] += 1
        later = words.places[words.steps[0].stop:]
        seen = np.bincount(gold[later - 1] * len(pairs) + gold[later], minlength=pairs.size).reshape(pairs.shape)
        return error, seen - expected

    def entities(self, texts: list[str | None]) -> list[list[dict]]:
        """The names in each text, in order: where they begin and end, their label and their text."""
        found = []
        for part in in_parts(texts):
            names = self.names(part)
            columns = names.begins.tolist(), names.ends.tolist(), names.labels.tolist(), names.texts
            rows = [{"start": start, "end": end, "label": self.labels[label], "text": text} for start, end, label, text in zip(*columns)]
            found += [rows[first:last] for first, last in pairwise(names.bounds.tolist())]
        return found

    def names(self, texts: list[str | None]) -> Names:
        """The names in some texts, as columns."""
        words = Words(texts)
        tags = self.best_tags(words)
        places = np.flatnonzero(tags)
        firsts = np.flatnonzero(tags[places] % 2)
        text_of, begins = words.text_of[places[firsts]], words.begins[places[firsts]]
        ends = words.ends[places[np.append(firsts[1:], len(places))[:len(firsts)] - 1]]
        cut = [texts[i][start:end] for i, start, end in zip(text_of.tolist(), begins.tolist(), ends.tolist())]
        bounds = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
        return Names(bounds, begins, ends, tags[places[firsts]] // 2, cut)


@dataclass
class Names:
    """Where the names of each text begin among all, then for each name its place, the number of its label, and its text."""

    bounds: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    labels: np.ndarray
    texts: list[str]


def in_parts(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in parts that end when they hold so many characters."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHARACTERS_AT_ONCE or i == len(texts) - 1:
            yield texts[first:i + 1]
            first, size = i + 1, 0


def _summed(rows: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """The sum of the rows of each group."""
    width = rows.shape[1]
    places = groups[:, None] * np.int64(width) + np.arange(width)
    return np.bincount(places.ravel(), rows.ravel(), count * width).reshape(count, width)


def gold_tags(words: Words, entities: list[list], labels: tuple[str, ...]) -> np.ndarray:
    """Tags of the words that marked names cover; other labels count as outside."""
    tags = np.zeros(len(words.ids), np.int64)
    marked = [sorted((e["start"], e["end"], labels.index(e["label"])) for e in found or () if e["label"] in labels) for found in entities]
    place = [0] * len(marked)
    before = None
    for i, (number, start, end) in enumerate(zip(words.text_of.tolist(), words.begins.tolist(), words.ends.tolist())):
        names = marked[number]
        while place[number] < len(names) and names[place[number]][1] <= start:
            place[number] += 1
        if place[number] < len(names) and names[place[number]][0] < end:
            here = number, place[number]
            tags[i] = 2 * names[place[number]][2] + (2 if here == before else 1)
            before = here
    return tags


def learn(model: EntityModel, texts: list[str], entities: list[list], passes: int = PASSES, step: float = STEP) -> EntityModel:
    """The model after some passes over marked passages, by gradient steps of adapted size."""
    weights, pairs = model.weights.copy(), model.pairs.copy()
    current = EntityModel(model.labels, weights, pairs)
    sizes, pair_sizes = np.full(weights.shape, 0.1, np.float32), np.full(pairs.shape, 0.1)
    groups = [Words(texts[i:i + STEP_PASSAGES]) for i in range(0, len(texts), STEP_PASSAGES)]
    gold = [gold_tags(w, entities[i * STEP_PASSAGES:(i + 1) * STEP_PASSAGES], model.labels) for i, w in enumerate(groups)]
    distinct = [tuple(x.astype(np.int32) for x in np.unique(w.known.ravel(), return_inverse=True)) for w in groups]
    rng = np.random.default_rng(len(texts))
    for _ in range(passes):
        for i in rng.permutation(len(groups)):
            words = groups[i]
            if not len(words.ids):
                continue
            error, pair_error = current.gradient(words, gold[i])
            unmoved, place = distinct[i]
            for side in range(SIDES):
                by_word = _summed(error, words.near(side), len(words.known))
                rows = moved(unmoved, side)
                change = _summed(np.repeat(by_word, 6, axis=0), place, len(rows))
                here, size = weights.take(rows, axis=0), sizes.take(rows, axis=0)
                change -= DECAY * here * len(error)
                size += change**2
                sizes[rows] = size
                weights[rows] = here + step * change / np.sqrt(size)
            pair_sizes += pair_error**2
            pairs += step * pair_error / np.sqrt(pair_sizes)
    return current


def fit_entity_model(passages: DataFrame, labels: tuple[str, ...] = LABELS, rounds: int = ROUNDS) -> EntityModel:
    """Learn from passages: ``text`` and ``entities``, an array of ``(start, end, label)`` in characters.

    Passages that are not annotated (null entities) are left out.  Without any, the model finds nothing.
    """
    marked = passages.where("text IS NOT NULL AND entities IS NOT NULL").select("text", "entities")
    count = marked.count()
    tasks = max(1, math.ceil(count / PASSAGES_PER_TASK), min(4, count // LEAST_PER_TASK))
    marked = persist_cut(marked.repartition(tasks, F.xxhash64("text")))
    spark, model = passages.sparkSession, EntityModel.blank(labels)
    tags = model.pairs.shape[0]
    for _ in range(rounds):
        start = model

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = sorted((r for batch in batches for r in batch.to_pylist()), key=lambda r: zlib.crc32(r["text"].encode("utf-8", "replace")))
            if not rows:
                return
            learnt = learn(start, [r["text"] for r in rows], [r["entities"] for r in rows])
            table = np.vstack([learnt.weights, learnt.pairs])
            used = np.flatnonzero(np.abs(table).sum(axis=1) > 0)
            yield pa.RecordBatch.from_pydict({"row": used, "weights": pa.array(list(table[used].astype(np.float64)), pa.list_(pa.float64()))})

        shares = marked.mapInArrow(train, "row bigint, weights array<double>")
        mean = [(F.sum(F.get("weights", F.lit(i))) / tasks).alias(f"w{i}") for i in range(tags)]
        table = np.zeros((TABLE_ROWS + tags, tags), np.float32)
        averaged = shares.groupBy("row").agg(*mean).toPandas()
        table[averaged["row"].to_numpy(np.int64)] = averaged.drop(columns="row").to_numpy(np.float32)
        model = EntityModel(labels, table[:TABLE_ROWS], table[TABLE_ROWS:])
    return model


def save_entity_model(model: EntityModel, spark: SparkSession, path: str) -> None:
    """Write a model as a table of one row, replacing an earlier one."""
    row = (list(model.labels), bytearray(model.weights.tobytes()), bytearray(model.pairs.tobytes()))
    spark.createDataFrame([row], "labels array<string>, weights binary, pairs binary").coalesce(1).write.mode("overwrite").parquet(path)


def load_entity_model(spark: SparkSession, path: str) -> EntityModel:
    row = spark.read.parquet(path).first()
    tags = len(tag_names(row.labels))
    weights, pairs = (np.frombuffer(x, np.float32).reshape(-1, tags) for x in (row.weights, row.pairs))
    return EntityModel(tuple(row.labels), weights, pairs)


def entity_spans(text: Column, model: EntityModel) -> Column:
    """The names in each text with their places and labels; a null text has none."""
    @F.arrow_udf(ENTITY)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in _found(model, batches):
            labels = pa.array(model.labels).take(pa.array(found.labels))
            columns = pa.array(found.begins), pa.array(found.ends), labels, pa.array(found.texts, pa.string())
            yield pa.ListArray.from_arrays(found.bounds, pa.StructArray.from_arrays(columns, ["start", "end", "label", "text"]))

    return spans(text)


def entity_tagger(model: EntityModel) -> Callable[[Column], Column]:
    """A function from a text column to the names in it, in text order, repeats kept."""
    @F.arrow_udf(T.ArrayType(T.StringType()))
    def names(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in _found(model, batches):
            yield pa.ListArray.from_arrays(found.bounds, pa.array(found.texts, pa.string()))

    return names


def _found(model: EntityModel, batches: Iterator[pa.Array]) -> Iterator[Names]:
    return (model.names(part) for texts in batches for part in in_parts(texts.to_pylist()))
