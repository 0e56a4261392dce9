"""Ready-to-run corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html) as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.clusters import cluster_vectors
from podium.llm.infill import fill_in_middle, infill_digests
from podium.llm.language import identify_languages, learn_languages
from podium.llm.mixing import mix_sources
from podium.llm.nearest import nearest_neighbours
from podium.llm.neardup import similar_documents
from podium.llm.packing import pack_documents
from podium.llm.passages import repeated_passages
from podium.llm.quality import judge_quality
from podium.llm.shards import document_shards
from podium.llm.warc import read_pages, write_pages
from podium.llm.webtext import extract_main_text
from podium.session import new_run_dir, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen contiguous shards of documents with nearly equal bytes."""
    return document_shards(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to a WARC archive and read back from it."""
    path = new_run_dir(spark, "warc")
    write_pages(_table(spark, data_dir, "pages"), path)
    return read_pages(spark, path).select(
        "page_id", "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type", "refers_to"
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a quality verdict for every document."""
    return judge_quality(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of every document in a mix of sources flatter than the corpus."""
    return mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source", "text")).drop("text")


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them, by their ids, are held out from training."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(documents.where(~held_out).select("text", "lang"))
    return identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return similar_documents(_table(spark, data_dir, "documents")).drop("key")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of documents that other documents repeat."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form, cuts and digests of every document."""
    rearranged = fill_in_middle(_table(spark, data_dir, "documents"))
    return rearranged.withColumn("digests", infill_digests("output", "form")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "digests.*")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding around 16 centroids, with digests of these."""
    members, centroids = cluster_vectors(_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    # One row per centroid.
    return members.join(F.broadcast(centroids.select("cluster", "cluster_inertia", "inertia", digest)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    return extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
