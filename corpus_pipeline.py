"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, corpus_dir)`` and returns a DataFrame: the
documents it keeps with their columns, or, for the last one, the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import decontamination, jobs, line_chunks, packing, quality, simhash
from cadenza.session import shared_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, jobs.read(spark, corpus_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Take out passages of several lines that an earlier document has, and count the characters anew."""
    shared_dir(spark)
    shorter = line_chunks.drop_repeated_chunks(docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    shared_dir(spark)
    return simhash.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    shared_dir(spark)
    found = f"found_{uuid.uuid4().hex}"  # no column of the documents
    searched = decontamination.with_benchmark_matches(docs, jobs.read(spark, corpus_dir, "benchmark"), found_col=found)
    return searched.where(F.size(F.col(found)["matches"]) == 0).drop(found)


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    shared_dir(spark)
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written to the shared folder and read again."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.read(spark, corpus_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, corpus_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
