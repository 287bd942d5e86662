"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

A fingerprint holds, bit by bit, the majority of the hashes of a document's word shingles.
Documents link when their fingerprints differ in at most ``radius`` bits.

Links are found through ``2^(radius+1) - 1`` tables, each of which keys the fingerprints by
the bits under a mask.  Bit i belongs to a vector over GF(2) of length ``radius + 1``, and
the mask of table m holds the bits whose vector has an odd product with m.  The vectors of
any ``radius`` bits leave some m orthogonal to all of them, so every pair within the radius
meets in some table (Pagh, "Locality-sensitive Hashing without False Negatives", SODA 2016).

Equal fingerprints are one node from the start.  Within a bucket, members near its smallest
fingerprint link to that one; only where some member lies farther off are the members
compared with each other, in tiles of bounded size that give a few links per member instead
of all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from docforge.llm.rows import one_row_each
from docforge.operators.components import connected_components
from docforge.runtime import persist_cut, work_dir
from docforge.sources.tables import table

BITS = 64
HASH_SEED = 42
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Members of a bucket that one task compares with each other.
TILE = 1024


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer; zero without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text of fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").translate(FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    begins, stops = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(begins), 1 << 16):
        spans = zip(begins[at : at + (1 << 16)], stops[at : at + (1 << 16)])
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(begins)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle_words) for x in texts], dtype="int64")

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Masks such that any two words within ``radius`` bits agree under one of them."""
    tables = 2 ** (radius + 1) - 1
    vectors = [i % tables + 1 for i in range(BITS)]
    masks = [sum(1 << i for i, v in enumerate(vectors) if (v & m).bit_count() % 2) for m in range(1, tables + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _tile_links(members: pd.Series, radius: int) -> list[list[tuple[int, int]]]:
    """For each list of fingerprints, a link from each member to the smallest one it reaches."""
    found = []
    for values in members:
        prints = np.unique(np.asarray(values, np.int64))
        near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= radius
        label, before = np.arange(len(prints)), None
        while before is None or (label != before).any():
            before = label
            label = np.where(near, label[None, :], len(prints)).min(axis=1)
            label = label[label]
        moved = np.flatnonzero(label != np.arange(len(prints)))
        found.append(list(zip(prints[moved].tolist(), prints[label[moved]].tolist())))
    return found


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """``(src, dst)`` links that connect the distinct fingerprints ``fp`` within ``radius`` bits.

    Two fingerprints within the radius are always connected, if not always directly.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("t"), F.lit(m).cast("bigint").alias("mask"))
                      for i, m in enumerate(covering_masks(radius))])
    keys = prints.select("fp", F.explode(masks).alias("m")).select(
        "fp", F.col("m.t").alias("t"), F.col("fp").bitwiseAND(F.col("m.mask")).alias("key"))
    buckets = (
        keys.groupBy("t", "key").agg(F.min("fp").alias("pivot"), F.count(F.lit(1)).alias("size")).where("size > 1")
    )
    members = persist_cut(
        keys.join(buckets, ["t", "key"]).where(F.col("fp") != F.col("pivot"))
        .withColumn("far", F.bit_count(F.col("fp").bitwiseXOR(F.col("pivot"))) > radius)
    )
    direct = members.where(~F.col("far")).select(F.col("fp").alias("src"), F.col("pivot").alias("dst"))
    mixed = members.where("far and size > 2").select("t", "key").distinct()
    blocks = F.ceil(F.col("size") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    tiles = (
        members.join(mixed, ["t", "key"])
        .select("t", "key", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .groupBy("t", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list("fp").alias("fps"))
    )

    @F.pandas_udf("array<struct<src: bigint, dst: bigint>>")
    def links(fps: pd.Series) -> pd.Series:
        return pd.Series([[{"src": a, "dst": b} for a, b in x] for x in _tile_links(fps, radius)])

    crossed = tiles.select(F.explode(links("fps")).alias("link")).select("link.src", "link.dst")
    return direct.unionByName(crossed).distinct()


def near_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``(fp, group_fp, component_id)`` for each distinct fingerprint of ``(doc_id, fp)`` rows.

    ``group_fp`` is the smallest fingerprint of the group and ``component_id`` its smallest
    ``doc_id``; that is null only if all ids of the group are.
    """
    distinct = persist_cut(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_links(distinct, radius)).select(F.col("node").alias("fp"), "component")
    placed = persist_cut(distinct.join(linked, "fp", "left").withColumn("group_fp", F.coalesce("component", "fp")))
    firsts = placed.groupBy("group_fp").agg(F.min("first_id").alias("component_id"))
    return placed.join(firsts, "group_fp").select("fp", "group_fp", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fp, group_fp, component_id)`` for every row of ``docs``.

    Null and empty texts have fingerprint zero and link like any other.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    prints = persist_cut(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    return prints.join(near_groups(prints, radius), "fp").select("doc_id", "fp", "group_fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group, with all its columns."""
    folder = work_dir(docs.sparkSession, "simhash")
    docs.select(F.struct("*").alias("row"), "doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    groups = near_groups(rows.select("doc_id", "fp"), radius)
    first = rows.join(groups, "fp").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return one_row_each(first, "group_fp").select("row.*")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id that its links reach."""
    found = near_duplicates(table(spark, base_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
