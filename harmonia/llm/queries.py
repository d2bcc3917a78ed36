"""Ready-made corpus queries over the tables of one folder: documents, pages, labels and others."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from harmonia.llm import (byte_bpe, decontamination, factorization_machine, length_buckets, near_duplicates, perspectives, quality_rules,
                          shard_tree, tokens, url_model, web_archives)
from harmonia.llm.tables import stored
from harmonia.plans.storage import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), shingle_words=4)


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _table(spark, root, "documents").select("doc_id", "lang", "text")
    stats = stored(quality_rules.with_text_statistics(docs).drop("text"), "text-statistics")
    cutoffs = quality_rules.certified_cutoffs(stats, _table(spark, root, "labels"))
    return quality_rules.with_verdict(stats, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = factorization_machine.train(docs, _table(spark, root, "labels").where(~held_out), ("n_chars",))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         factorization_machine.score(model, F.col("text"), F.col("n_chars")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the words they cover."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document; counts are kept in the folder named by ``harmonia.token_cache``."""
    cache = spark.conf.get("harmonia.token_cache", None) or run_dir(spark, "token-cache")
    counts = tokens.cached_token_counts(_table(spark, root, "documents"), _tokenizer(), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def length_bucket_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in batches of similar token length."""
    docs = _table(spark, root, "documents")
    return length_buckets.pack(docs.select("doc_id", tokens.token_count(F.col("text"), _tokenizer()).alias("n_tokens")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard among 24, and its shard once a 25th is added."""
    text = F.col("text")
    rows = stored(_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32")), "document-sizes")
    return (shard_tree.with_shards(rows, shard_tree.even_tree(24)).withColumn("law", F.lit("key"))
            .withColumn("grown_shard", shard_tree.shard_of(F.col("doc_id"), shard_tree.even_tree(25))))


def rotated_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from each speaker's view."""
    return perspectives.rotate(_table(spark, root, "conversations"))


URL_RULES = [url_model.Rule("block", "net", "/"), url_model.Rule("allow", "example.net", "/en/"),
             url_model.Rule("block", "example.com", "/de/"), url_model.Rule("allow", "org", "/fr/")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the rules, or else by what they teach."""
    return url_model.judge(_table(spark, root, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = web_archives.write_archives(_table(spark, root, "pages"), run_dir(spark, "archives"), now)
    return web_archives.read_archives(index).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as the number of tokens and digests of ids and text."""
    ids = byte_bpe.encode(_table(spark, root, "documents"), _tokenizer())
    return byte_bpe.decode(ids, _tokenizer()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
