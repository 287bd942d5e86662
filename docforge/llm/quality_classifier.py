"""Quality classifier: a byte-level convolutional network trained on labelled documents.

The network is fitted on the driver to a bounded sample of chunks, and then scores the whole
text of every document in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.byte_network import Network, Scorer, constant, sample_chunks, train, with_share
from docforge.sources.tables import table

#: Documents of each label that the network is fitted to, and fewest and most chunks of each.
DOCUMENTS_PER_LABEL, CHUNKS_PER_DOCUMENT = 2000, (8, 128)

#: Lowest score of a document that is accepted.
ACCEPTED = 0.7


def held_out(doc_id: Column) -> Column:
    """Whether a document's label serves to measure the classifier, not to fit it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, documents_per_label: int = DOCUMENTS_PER_LABEL,
        chunks: tuple[int, int] = CHUNKS_PER_DOCUMENT) -> Network:
    """Learn ``quality`` (0 or 1) from the labels that are not held out.

    The sample holds as many documents of either label as it can; the share of good ones among
    all labels then sets the level of the scores.  If the labels that can be used are all alike, every text gets that label; without any,
    every text is accepted.
    """
    usable = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int").alias("quality"))

    @F.pandas_udf("array<binary>")
    def sampled(texts: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([sample_chunks(x, *chunks, int(i) % (1 << 32)) for x, i in zip(texts, ids)])

    examples = []
    for label in (0, 1):
        chosen = usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents_per_label)
        found = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
        examples += found.select("doc_id", "quality", sampled("text", "doc_id").alias("chunks")).collect()
    counts = {r.quality: r["count"] for r in usable.where("quality IN (0, 1)").groupBy("quality").count().collect()}
    examples.sort(key=lambda r: (r.doc_id, r.chunks))
    seen = {r.quality for r in examples}
    if len(seen) < 2:
        return constant(seen.pop() if seen else 1)
    network = train([[bytes(c) for c in r.chunks] for r in examples], [r.quality for r in examples])
    return with_share(network, counts[1] / (counts[0] + counts[1]))


def quality_score(text: Column, network: Network) -> Column:
    """Probability, from the whole text alone, that a text is of good quality."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(network)
        for texts in batches:
            yield pd.Series([scorer.score(x) for x in texts], dtype="float64")

    return score(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns.

    A null text counts as empty, and is scored like any other.
    """
    return docs.where(quality_score(docs["text"], fit(docs, labels)) >= ACCEPTED)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out."""
    docs = table(spark, base_dir, "documents")
    network = fit(docs, table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
