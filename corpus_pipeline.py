"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack.

STAGES lists the steps in order. Each takes (spark, docs, root), where docs has the
columns of the documents table and root is the folder with the other tables.
``run`` applies them to all documents and stores what each returns, so a failed
run has lost at most one step and later steps start from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpace.llm import decontamination, jobs, packing, quality, simhash
from tillpace.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    net = quality.fit_quality(jobs.table(spark, root, "documents"), jobs.table(spark, root, "labels").where(~jobs.held_out(3)))
    return docs.where(quality.quality_score(net, "text") >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    jobs.ship_package(spark)
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    jobs.ship_package(spark)
    return packing.pack_sequences(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of a folder; returns the packed pieces."""
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
