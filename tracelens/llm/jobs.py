"""Training-data jobs over stored tables; each takes ``(spark, tables_dir)``.

Tables are Parquet files or folders named ``{tables_dir}/{name}.parquet``:
``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm import bpe, licenses, packing, quality, simhash, toxicity, warc
from tracelens.llm.decontamination import benchmark_overlap
from tracelens.llm.embedding_dedup import near_duplicate_vectors
from tracelens.llm.source_divergence import source_divergence
from tracelens.llm.training import held_out
from tracelens.llm.vector_search import top_k
from tracelens.session import fresh_work_dir, settle
from tracelens.sources.tables import table_path

# A document is taken as good from this quality score on, and as toxic from this toxicity on.
LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.5


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from a model trained on the labelled documents outside the held-out fifth."""
    documents = _read(spark, tables_dir, "documents")
    model = quality.train(documents, _read(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, from a network trained on the labelled documents outside the held-out fifth."""
    documents = _read(spark, tables_dir, "documents")
    model = toxicity.train(documents, _read(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_TOXICITY).cast("int"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over three-word shingles, and its group at two differing bits or fewer."""
    documents = _read(spark, tables_dir, "documents")
    fingerprints = settle(documents.select("doc_id", simhash.simhash(F.col("text")).alias("fingerprint")))
    grouped = simhash.near_duplicate_components(fingerprints, distance=2)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document, and the licence sentences that show them."""
    return licenses.scan_licenses(_read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors, by integer inner product, of every vector whose id is divisible by 50."""
    return top_k(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links at cosine 0.98 or more within its label, its group, and whether it is kept."""
    return near_duplicate_vectors(_read(spark, tables_dir, "embeddings"), threshold=0.98)


def tokenizer_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document encoded and decoded with the byte-level vocabulary ``byte_bpe_50k.json``.

    ``tokenizer_dir`` holds the vocabulary; by default the folder named by the
    environment variable ``TOKENIZER_DIR`` of the driver.
    """
    definition = bpe.read_definition(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.round_trip_digests(_read(spark, tables_dir, "documents"), definition)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to WARC files under the checkpoint folder, reads them back and returns the ordered capture index.

    Pages have no capture time of their own, so all records carry the time at
    which the job runs.
    """
    path = fresh_work_dir(spark, "warc")
    pages = _read(spark, tables_dir, "pages").withColumn("captured", F.current_timestamp())
    warc.write_archive(pages, path, "captured")
    history = warc.capture_history(warc.read_archive(spark, path))

    def page_of(name: str):
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return history.select(
        page_of("record_id").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        page_of("refers_to").alias("refers_to"),
        "url_key",
        "position",
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document goes in training sequences of a byte-level model (one unit per byte, one to end the text)."""
    return packing.pack(_read(spark, tables_dir, "documents"), F.octet_length("text") + 1)


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source's words are from those of the other sources of its language, and the terms that set it apart."""
    return source_divergence(_read(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in ten-word passages of benchmark items, and which items they are from."""
    found = benchmark_overlap(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )
