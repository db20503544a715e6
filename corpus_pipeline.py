"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the one before it kept. The classifiers learn from the table ``labels`` in
``tables_dir``. ``run`` applies all stages, writing and rereading each result,
so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm import packing, quality, simhash, toxicity
from tracelens.llm.jobs import LEAST_QUALITY, LEAST_TOXICITY
from tracelens.session import fresh_work_dir, settle
from tracelens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    model = toxicity.train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < LEAST_TOXICITY)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that reach the quality threshold."""
    model = quality.train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(quality.quality_score(F.col("text"), model) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Rows without doc_id stay only where their group has no other. Of rows with
    the same doc_id and text one stays; different texts that share a doc_id
    are documents of their own. Only ids, text hashes and fingerprints are
    grouped; the rows to drop are then taken out of the documents.
    """
    key = [F.col("doc_id"), F.xxhash64("text").alias("content")]
    fingerprints = settle(docs.select(*key, simhash.simhash(F.col("text")).alias("fingerprint")))
    rows = simhash.near_duplicate_components(fingerprints, distance=2)
    rows = settle(rows.groupBy("group", "component_id", "doc_id", "content").agg(F.count(F.lit(1)).alias("copies")))
    # Only rows with the smallest id of their group can stay, so a large group is never brought together.
    leads = F.col("doc_id").eqNullSafe(F.col("component_id"))
    first = rows.where(leads).groupBy("group").agg(F.min("content").alias("first"))
    decided = rows.where(leads).join(first, "group").withColumn("stays", F.col("content") == F.col("first")).drop("first")
    decided = decided.unionByName(rows.where(~leads).withColumn("stays", F.lit(False)))
    marked = decided.select(F.col("doc_id").alias("id"), F.col("content").alias("hash"), "stays", "copies")

    def matching(some: DataFrame, how: str) -> DataFrame:
        return docs.join(some, docs["doc_id"].eqNullSafe(some["id"]) & (F.xxhash64(docs["text"]) == some["hash"]), how)

    repeated = settle(marked.where("stays AND copies > 1"))
    kept = matching(marked.where("NOT stays OR copies > 1"), "left_anti")
    return kept if repeated.isEmpty() else kept.unionByName(matching(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packing.pack(docs, F.octet_length("text") + 1)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    out = fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
