"""Bounded samples of labelled texts for the classifiers trained in this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tracelens.llm.sampling import bounded_sample
from tracelens.session import settle

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learned from (false for a NULL id)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, target: str, max_rows: int, max_bytes: int) -> DataFrame:
    """``(doc_id, text, target)`` for at most ``max_rows`` labelled documents outside the held-out fifth.

    The sample is the smallest ids by hash, so it is the same on every run.
    Documents whose labels are NULL or contradict each other, NULL texts and
    texts over ``max_bytes`` (which bound what training holds in memory) are
    not learned from; scoring has no such limits.
    """
    usable = (
        labels.select("doc_id", F.col(target).cast("int").alias("target"))
        .where(F.col("doc_id").isNotNull() & F.col("target").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("target").alias("target"), F.max("target").alias("most"))
        .where(F.col("target") == F.col("most"))
        .select("doc_id", "target")
    )
    sample = bounded_sample(usable, ["doc_id"], max_rows, usable.count())
    # The sample has at most max_rows rows of two numbers, whatever the size of the tables.
    return (
        documents.select("doc_id", "text")
        .where(F.octet_length("text") <= max_bytes)
        .join(F.broadcast(sample), "doc_id")
        .dropDuplicates(["doc_id"])
    )


def collect_features(features: DataFrame, columns: list[str], max_bytes: int) -> list[Row]:
    """Rows of a sample, by doc_id, whose binary ``columns`` hold at most ``max_bytes`` together.

    If they hold more, rows are taken in the order of a hash of their ids, the
    same on every run, until the limit is reached.
    """
    size = sum((F.octet_length(c) for c in columns), F.lit(0)).cast("long")
    stored = settle(features)
    # The window runs over the few thousand ids of the sample.
    upto = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = stored.select("doc_id", size.alias("size")).withColumn("upto", upto).where(F.col("upto") <= max_bytes).select("doc_id")
    return sorted(stored.join(within, "doc_id").collect(), key=lambda r: r["doc_id"])
