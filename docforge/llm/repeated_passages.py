"""Passages that documents share, by sparse suffix arrays.

Of every text, the array retains only the suffixes that begin at minimisers: the word run
with the smallest hash among all runs of a window.  The window is set so that each passage of
``min_words`` words holds one, and the same one wherever the passage stands.  Suffixes whose
opening run occurs in one document only are left out early.  The others are range-sorted over
the cluster; ties go by document, so a passage that a third of all documents share spreads
over many tasks.  Each suffix is then compared with the nearest suffixes of other documents
before and after it, and the match is extended to the right and to the left.

The nearest suffixes share the most to the right, and in a second order the most to the left.
Together they bound what any document can share there.  Where a bound allows for a passage that
neither neighbour has, all passages of the least length around that place are looked up by hash.

Neighbours give the spans, but not all documents that hold them.  So each run of the least length
is linked by hash with its first occurrence, and linked passages form a class.  The first
occurrences are what has to stay when the copies are removed.

Words are compared by 24-bit codes.  What later steps read again is written sorted, so that
equal passages stand together and take little room.  The suffixes on the borders of two partitions are
compared once more among themselves, a few rows for each partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docforge.llm.simhash_dedup import FOLD
from docforge.operators.components import connected_components
from docforge.runtime import scratch_tables, work_dir
from docforge.sources.tables import table

#: Fewest words of a shared passage, and words of the run by which minimisers are chosen.
MIN_WORDS, SEED_WORDS = 50, 8

#: Writes rows to a folder and reads them from there.
Store = Callable[[DataFrame], DataFrame]

MIX = np.uint64(0x9E3779B97F4A7C15)

CODE_BYTES = 3

#: Rows of a few numbers that are broadcast; a longer table is joined by a shuffle.
BROADCAST_ROWS = 500_000

SUFFIX = "suffix binary, before binary, doc_id bigint, word bigint"
COMPARED = "doc_id bigint, word bigint, ahead bigint, after bigint, start bigint, stop bigint, other_id bigint, suffix binary, before binary, border boolean"
OWNED = ("passage", "doc_id", "start", "word", "last_id", "near_id", "near_word")
MATCH = pa.schema([*((name, pa.int64()) for name in ("doc_id", "word", "ahead", "after", "start", "stop", "other_id")),
                   ("suffix", pa.binary()), ("before", pa.binary()), ("border", pa.bool_())])


def word_codes(text: str | None) -> np.ndarray:
    """A code for each word; words are runs of anything but ASCII white space, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "replace").translate(FOLD).split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) >> np.uint32(8)


def minimisers(codes: np.ndarray, min_words: int, seed_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the retained suffixes, and the hashes of the runs that they begin with."""
    window = min_words - seed_words + 1
    hashes = np.zeros(max(0, len(codes) - seed_words + 1), np.uint64)
    for j in range(seed_words):
        hashes = hashes * MIX + codes[j : j + len(hashes)]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = []
    for at in range(0, len(hashes) - window + 1, 1 << 16):
        part = np.lib.stride_tricks.sliding_window_view(hashes[at : at + (1 << 16) + window - 1], window)
        places.append(np.unique(part.argmin(axis=1) + np.arange(len(part))) + at)
    chosen = np.unique(np.concatenate(places))
    return chosen, hashes[chosen].view(np.int64)


def _seeds(docs: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("seed", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, seeds = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                _, found = minimisers(word_codes(text.as_py()), min_words, seed_words)
                seeds.append(np.unique(found))
                ids.append(np.full(len(seeds[-1]), doc_id, np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(seeds))], schema=schema)

    return docs.mapInArrow(find, "doc_id bigint, seed bigint")


def _suffixes(docs: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """The retained suffixes of rows with ``doc_id``, ``text`` and the ``seeds`` that matter."""
    schema = pa.schema([("suffix", pa.binary()), ("before", pa.binary()), ("doc_id", pa.int64()), ("word", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, seeds in zip(*(batch.column(c) for c in ("doc_id", "text", "seeds"))):
                codes = word_codes(text.as_py())
                places, found = minimisers(codes, min_words, seed_words)
                ordered = codes.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - CODE_BYTES :]
                backward = ordered[::-1]
                for at in places[np.isin(found, seeds.values.to_numpy())].tolist():
                    rows.append({"suffix": ordered[at : at + min_words].tobytes(), "doc_id": doc_id.as_py(), "word": at,
                                 "before": backward[len(codes) - at : len(codes) - at + min_words - seed_words].tobytes()})
                    if len(rows) >= 20_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.mapInArrow(find, SUFFIX)


def _common(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many first codes two rows share, ``most`` at most."""
    differ = np.concatenate([a != b, np.ones((len(a), 1), bool)], axis=1)
    return np.minimum(differ.argmax(axis=1), most)


def _matrix(column: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each row, filled up with zeros, and their number."""
    data = np.frombuffer(b"".join(x.ljust(CODE_BYTES * width, b"\0") for x in column), np.uint8)
    codes = np.zeros((len(column), width, 4), np.uint8)
    codes[:, :, 4 - CODE_BYTES :] = data.reshape(len(column), width, CODE_BYTES)
    return codes.view(">u4")[:, :, 0].astype(np.uint32), np.fromiter(map(len, column), np.int64, len(column)) // CODE_BYTES


class _Neighbours:
    """Compares sorted suffixes, batch by batch, with the nearest ones of other documents."""

    def __init__(self, min_words: int):
        self.min_words = min_words
        self.rows: list[tuple[bytes, bytes, int, int]] = []
        self.first = True

    def add(self, rows: list[tuple[bytes, bytes, int, int]], last: bool = False) -> list[dict]:
        """What the suffixes that are followed by one of another document, or by none, share.

        ``ahead`` and ``after`` are the most words that a neighbour shares on either side; a
        match has the span and the document of the best neighbour.
        """
        rows = self.rows + rows
        if not rows:
            return []
        suffix, before, ids, words = zip(*rows)
        doc = np.array(ids)
        starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        run = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(doc)]))
        # The run of a document before those not yet compared is kept for comparison only.
        begin = 0 if self.first else int(starts[1]) if len(starts) > 1 else len(doc)
        end = len(doc) if last else int(starts[-1])
        found = []
        if end > begin:
            right, right_size = _matrix(suffix, self.min_words)
            left, left_size = _matrix(before, self.min_words)
            at = np.arange(begin, end)
            best = np.zeros(len(at), np.int64)
            spans, most = np.zeros((len(at), 3), np.int64), np.zeros((len(at), 2), np.int64)
            for other in (starts[run[at]] - 1, np.r_[starts, len(doc)][run[at] + 1]):
                real = np.flatnonzero((other >= 0) & (other < len(doc)))
                i, j = at[real], other[real]
                after = _common(right[i], right[j], np.minimum(right_size[i], right_size[j]))
                ahead = _common(left[i], left[j], np.minimum(left_size[i], left_size[j]))
                most[real] = np.maximum(most[real], np.stack([ahead, after], axis=1))
                better = after + ahead > best[real]
                best[real[better]] = (after + ahead)[better]
                spans[real[better]] = np.stack([ahead, after, doc[j]], axis=1)[better]
            for k, (total, (left_most, right_most), (ahead, after, other_id)) in enumerate(zip(best.tolist(), most.tolist(), spans.tolist())):
                word = words[begin + k]
                row = {"doc_id": ids[begin + k], "word": word, "ahead": left_most, "after": right_most,
                       "suffix": suffix[begin + k], "before": before[begin + k], "border": False}
                if total >= self.min_words:
                    row |= {"start": word - ahead, "stop": word + after, "other_id": other_id}
                found.append(row)
        if not last and len(starts) > 1:
            # Keep one row of the document before the last run, and the run itself.
            self.rows, self.first = rows[int(starts[-1]) - 1 :], False
        else:
            self.rows = rows
        return found


def _compare(suffixes: DataFrame, order: list[str], min_words: int, parts: int, store: Store) -> DataFrame:
    """All suffixes, written in order, with what they share with their neighbours.

    The suffixes on the borders of the partitions come twice, as compared within their
    partition and as compared with each other.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, edge, opening = _Neighbours(min_words), [], True
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("suffix", "before", "doc_id", "word"))))
            for row in rows if opening else ():
                edge.append(row)
                if row[2] != edge[0][2]:
                    opening = False
                    break
            for at in range(0, len(rows), 4096):
                yield pa.RecordBatch.from_pylist(near.add(rows[at : at + 4096]), MATCH)
        yield pa.RecordBatch.from_pylist(near.add([], last=True), MATCH)
        edge = {*edge, *near.rows}
        yield pa.RecordBatch.from_pylist([dict(zip(("suffix", "before", "doc_id", "word", "border"), (*x, True))) for x in edge], MATCH)

    sort = lambda rows: rows.sortWithinPartitions(*order).mapInArrow(compare, COMPARED)
    compared = store(sort(suffixes.repartitionByRange(parts, *order)))
    borders = sort(compared.where("border").select("suffix", "before", "doc_id", "word").coalesce(1))
    return compared.unionByName(borders).where("NOT border").drop("border")


def _stored(rows: DataFrame) -> DataFrame:
    """Rows in a folder that stays, as the result reads them."""
    folder = work_dir(rows.sparkSession, "shared-passages")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _sized(rows: DataFrame) -> DataFrame:
    """A stored table, to be broadcast if it is small enough to be."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _run_hashes(codes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of all runs of so many words in each row."""
    hashes = np.zeros((len(codes), codes.shape[1] - words + 1), np.uint64)
    for j in range(words):
        hashes = hashes * MIX + codes[:, j : j + hashes.shape[1]]
    return hashes


def _windows(rows: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, start, passage)``: hashes of all runs of ``min_words`` words that a suffix's
    row shows between ``first`` and ``last``, places relative to the suffix."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("passage", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                ids, words, first, last = (part.column(c).to_numpy() for c in ("doc_id", "word", "first", "last"))
                (right, right_size), (left, left_size) = (_matrix(part.column(c).to_pylist(), min_words) for c in ("suffix", "before"))
                codes = np.concatenate([left[:, ::-1], right], axis=1).astype(np.uint64)
                hashes = _run_hashes(codes, min_words)
                begin = np.arange(-min_words, 1)[None, :]
                first, last = np.maximum(first, -left_size), np.minimum(last, right_size)
                row, place = np.nonzero((begin >= first[:, None]) & (begin + min_words <= last[:, None]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row]), pa.array(words[row] + place - min_words), pa.array(hashes[row, place].view(np.int64))], schema=schema)

    return rows.select("doc_id", "word", "first", "last", "suffix", "before").mapInArrow(find, "doc_id bigint, start bigint, passage bigint")


def _looked_up(suffixes: DataFrame, bounds: DataFrame, min_words: int, store: Store) -> DataFrame:
    """Passages of ``min_words`` words that the neighbours have left open.

    ``bounds`` says how far a suffix's document can share words with others, and how far its
    matches reach.  The open passages are held against all suffixes that begin alike.
    """
    covered = (F.col("start") <= F.col("word") - F.col("ahead")) & (F.col("stop") >= F.col("word") + F.col("after"))
    left_open = (F.col("ahead") + F.col("after") >= min_words) & ~F.coalesce(covered, F.lit(False))
    unsure = store(bounds.where(left_open).select("doc_id", "word", "seed", (-F.col("ahead")).alias("first"), F.col("after").alias("last")))
    texts = suffixes.select("doc_id", "word", "seed", "suffix", "before")
    asked = _windows(texts.drop("seed").join(_sized(unsure.drop("seed")), ["doc_id", "word"]), min_words)
    asked = store(asked.distinct())
    seeds = store(unsure.select("seed").distinct())
    alike = texts.join(_sized(seeds), "seed", "left_semi").withColumns({"first": F.lit(-min_words).cast("bigint"), "last": F.lit(min_words).cast("bigint")})
    held = _windows(alike, min_words).join(_sized(store(asked.select("passage").distinct())), "passage", "left_semi")
    several = held.groupBy("passage").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    other = F.when(F.col("doc_id") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    return asked.join(several, "passage").select("doc_id", "start", (F.col("start") + min_words).alias("stop"), other.alias("other_id"))


def _owned(suffixes: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """``(passage, doc_id, start, word, last_id, near_id, near_word)``: runs of ``min_words`` words by hash, each under its minimiser ``word``.

    Equal runs of several documents in a batch are linked at once: the first is given with the last
    document among them, and each other suffix once with the place of a first one, ``near_id`` and
    ``near_word``.  So a passage that most documents hold leaves a few rows to compare for each batch.
    """
    schema = pa.schema([(c, pa.int64()) for c in OWNED])
    offsets = np.arange(seed_words - min_words, 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                ids, words, after = (part.column(c).to_numpy() for c in ("doc_id", "word", "after"))
                (right, right_size), (left, left_size) = (_matrix(part.column(c).to_pylist(), min_words) for c in ("suffix", "before"))
                codes = np.concatenate([left[:, ::-1], right], axis=1).astype(np.uint64)
                seeds = _run_hashes(codes, seed_words)
                seeds = (seeds ^ (seeds >> np.uint64(31))) * MIX
                chosen = seeds[:, min_words, None]
                # A run belongs to the first of the smallest seeds in it.
                smaller = np.logical_and.accumulate(seeds[:, min_words - 1 : seed_words - 1 : -1] > chosen, axis=1)[:, ::-1]
                least = np.logical_and.accumulate(seeds[:, min_words:] >= chosen, axis=1)
                owned = np.concatenate([smaller, np.ones((len(codes), 1), bool)], axis=1) & least
                owned &= (offsets >= -left_size[:, None]) & (offsets + min_words <= np.minimum(after, right_size)[:, None])
                row, place = np.nonzero(owned)
                hashes, start = _run_hashes(codes, min_words)[row, place + seed_words], words[row] + offsets[place]
                order = np.lexsort((start, ids[row], hashes))
                row, start, hashes = row[order], start[order], hashes[order]
                new = np.r_[True, hashes[1:] != hashes[:-1]][: len(row)]
                begins = np.flatnonzero(new)
                alike = np.cumsum(new) - 1
                first_row = row[begins][alike]
                last = ids[row[np.r_[begins[1:], len(row)][: len(begins)] - 1]][alike]
                near = ~new & (ids[first_row] < last)
                linked = np.flatnonzero(near)
                _, once = np.unique(row[linked] * len(codes) + first_row[linked], return_index=True)
                kept = np.concatenate([np.flatnonzero(~near), linked[once]])
                columns = hashes[kept].view(np.int64), ids[row[kept]], start[kept], words[row[kept]], last[kept]
                places = (pa.array(x[first_row[kept]], mask=~near[kept]) for x in (ids, words))
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *places], schema=schema)

    return suffixes.select("doc_id", "word", "after", "suffix", "before").mapInArrow(find, ", ".join(f"{c} bigint" for c in OWNED))


def _joined(spans: DataFrame, *keep: Column) -> DataFrame:
    """``(doc_id, start_word, end_word)`` of spans ``(doc_id, start, stop)``, those that overlap or touch as one."""
    in_order = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    joined = spans.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(0)))
    return (
        joined.withColumn("passage", F.sum("new").over(in_order)).groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start_word"), F.max("stop").alias("end_word"), *keep).drop("passage")
    )


def _classed(spans: DataFrame, suffixes: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """The spans with their class and the parts of them that stay."""
    # Rows that are linked already are dealt by their links, not all by a common passage.
    alike = Window.partitionBy("passage", "near_id", "near_word")
    linked = F.col("near_id").isNotNull()
    runs = (
        _owned(suffixes, min_words, seed_words)
        .withColumns({"low": F.min(F.struct("doc_id", "start", "word")).over(alike), "high": F.max("last_id").over(alike)})
        .where(linked | (F.col("low.doc_id") < F.col("high")))
    )
    link = F.struct(F.coalesce("near_id", "low.doc_id").alias("doc_id"), F.coalesce("near_word", "low.word").alias("word"))
    first = F.when(~linked & (F.col("doc_id") == F.col("low.doc_id")) & (F.col("start") == F.col("low.start")), F.col("start"))
    # All runs of one minimiser hold it, so together they are one span.
    places = runs.groupBy("doc_id", "word").agg(
        F.collect_set(link).alias("links"), F.min(first).alias("start"), (F.max(first) + min_words).alias("stop"))
    opened = spans.select("doc_id", F.col("start_word").alias("word"), "start_word")
    so_far = Window.partitionBy("doc_id").orderBy("word", F.col("start_word").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    places = _stored(
        places.unionByName(opened, allowMissingColumns=True)
        .withColumn("node", F.struct("doc_id", F.last("start_word", ignorenulls=True).over(so_far).alias("start_word")))
        .where("links IS NOT NULL").drop("start_word")
    )
    links = places.select("node", F.explode("links").alias("link")).distinct()
    holders = places.select(F.struct("doc_id", "word").alias("link"), F.col("node").alias("first"))
    classes = connected_components(links.join(holders, "link").select("node", "first").distinct(), "node", "first")
    stay = _joined(places.where("start IS NOT NULL").select("doc_id", "start", "stop", "node"), F.min("node").alias("node"))
    stay = stay.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("start_word", "end_word"))).alias("stays"))
    return (
        spans.withColumn("node", F.struct("doc_id", "start_word")).join(classes, "node", "left").join(stay, "node", "left")
        .select(*spans.columns, F.coalesce("component", "node").alias("class_id"),
                F.coalesce("stays", F.array().cast("array<struct<start_word: bigint, end_word: bigint>>")).alias("stays"))
    )


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """``(doc_id, start_word, end_word, other_id, class_id, stays)`` of each passage that also stands in another document.

    Passages have ``min_words`` words or more; those that overlap in a document are joined.
    ``other_id`` is one of the documents that hold (a part of) it, and the end is exclusive.
    Passages that have such a run in common, directly or through others, have the same ``class_id``,
    which is the place of the first of them.  ``stays`` lists the parts that stand here first: when
    all other parts of the passages are removed, each shared run is still there once.
    Rows without an id are left out, and null and short texts share nothing.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    with scratch_tables(spark, "suffix-array") as store:
        seeds = store(_seeds(docs, min_words, seed_words))
        several = seeds.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("seed")
        wanted = seeds.join(several, "seed").groupBy("doc_id").agg(F.collect_set("seed").alias("seeds"))
        # Range partitioning reads its input twice, first for a sample.
        suffixes = store(_suffixes(docs.join(wanted, "doc_id"), min_words, seed_words))
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        forward = _compare(suffixes, ["suffix", "before", "doc_id", "word"], min_words, parts, store)
        backward = _compare(forward.select(F.lit(b"").alias("suffix"), "before", "doc_id", "word"),
                            ["before", "doc_id", "word"], min_words, parts, store)
        seed = F.xxhash64(F.expr(f"substring(suffix, 1, {CODE_BYTES * seed_words})"))
        forward = forward.withColumn("seed", seed)
        reach = ["doc_id", "word", "ahead", "after", "start", "stop"]
        bounds = store(
            forward.select(*reach, "seed").unionByName(backward.select(*reach, F.lit(None).cast("bigint").alias("seed")))
            .groupBy("doc_id", "word").agg(*[F.max(c).alias(c) for c in ("ahead", "after", "stop", "seed")], F.min("start").alias("start"))
        )
        near = forward.where("start IS NOT NULL").select("doc_id", "start", "stop", "other_id")
        matches = near.unionByName(_looked_up(forward, bounds, min_words, store))
        spans = _stored(_joined(matches, F.min("other_id").alias("other_id")))
        return _classed(spans, forward, min_words, seed_words)


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share, with their places."""
    return shared_passages(table(spark, base_dir, "documents"))
