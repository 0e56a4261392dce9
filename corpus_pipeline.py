"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables, and returns a DataFrame. Its result is written to the shared work
folder before the next stage reads it, so a lost executor repeats one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.language import identify_languages, learn_languages
from podium.llm.mixing import mix_sources
from podium.llm.neardup import one_of_each_class, similar_documents
from podium.llm.packing import pack_documents
from podium.llm.passages import repeated_passages, without_repeats
from podium.session import materialize, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike every known language; those without a language get the predicted one.

    A rejected text stays if it was labelled with the very language that it comes nearest
    to. Without any labels nothing is known, so nothing is dropped or labelled.
    """
    found = identify_languages(docs, learn_languages(docs.select("text", "lang")))
    kept = found.where(~F.col("rejected") | F.col("lang").eqNullSafe(F.col("lang_pred")))
    return kept.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit("und")))).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    return one_of_each_class(docs, similar_documents(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return without_repeats(docs, repeated_passages(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources; every document stays at least once."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram similarity join", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline")
    return docs
