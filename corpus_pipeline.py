"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
the columns of ``documents``; the last returns where every piece is packed.
``run`` writes each stage's result as Parquet and reads it back, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.components import small_enough
from estate_analytics.llm.line_dedup import remove_repeated_lines
from estate_analytics.llm.ngram_join import near_duplicate_groups
from estate_analytics.llm.packing import pack_documents
from estate_analytics.llm.quality_rules import keep_good_documents
from estate_analytics.llm.source_mixing import DOMAINS, WEIGHTS, mix_sources
from estate_analytics.llm.texts import read_documents, unused_name
from estate_analytics.llm.tokens import read_tokenizer
from estate_analytics.llm.storage import stored
from estate_analytics.operators.lineage import ensure_checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike every language of the corpus."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove repeated lines; a document that has no word left goes."""
    lost = unused_name(docs, "n_removed")
    left = remove_repeated_lines(docs, count=lost).where(rf"{lost} = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = stored(near_duplicate_groups(docs).where("doc_id IS NOT NULL"))
    gone = stored(groups.where("doc_id <> component_id").select("doc_id").distinct())
    left = docs.join(small_enough(gone), "doc_id", "left_anti").select(docs.columns)
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep all curated documents, and of the crawl as many as its target share beside them allows."""
    return mix_sources(docs, WEIGHTS, DOMAINS, share=None, mix=unused_name(docs, "mix")).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4,096 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; returns the packed pieces."""
    target = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, folder)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{k}")
        docs = spark.read.parquet(f"{target}/{k}")
    return docs
