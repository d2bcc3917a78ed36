"""Turn raw documents into training batches: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, folder of the other tables) and returns a DataFrame. Between stages
the documents are written as Parquet and read again, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from harmonia.llm import decontamination, factorization_machine, length_buckets, near_duplicates, quality_rules, tokens
from harmonia.llm.tables import stored

LEAST_SCORE = 0.3


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def passing_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules, at cutoffs certified on the labelled ones."""
    rows = docs.select("doc_id", "lang", F.struct("*").alias("row"))
    counted = stored(quality_rules.with_text_statistics(rows, "row.text"), "text-statistics")
    cutoffs = quality_rules.certified_cutoffs(counted, _labels(spark, folder))
    return quality_rules.with_verdict(counted, cutoffs).where("kept").select("row.*")


def passing_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, scores high enough."""
    model = factorization_machine.train(docs, _labels(spark, folder), ("n_chars",))
    return docs.where(factorization_machine.score(model, F.col("text"), F.col("n_chars")) >= LEAST_SCORE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates, also where ids repeat or are missing.

    ``docs`` must be a stored table: rows are told apart by their place in its files.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    groups = near_duplicates.near_duplicates(rows.select("row", "doc.text"), "row")
    return rows.join(groups.where("not kept").select("row"), "row", "left_anti").select("doc.*")


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in training batches of similar token length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return length_buckets.pack(docs.select("doc_id", tokens.token_count(F.col("text"), tokenizer).alias("n_tokens")))


STAGES = [
    ("quality rules", passing_quality_rules),
    ("quality classifier", passing_quality_classifier),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
