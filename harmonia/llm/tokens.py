"""Exact token counts of whole texts, with a stored cache of counts by content digest."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from harmonia.plans.storage import exists

#: The split pattern of byte-level BPE.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters outside the Latin, Greek and Cyrillic blocks and common punctuation. Libraries may
#: follow different Unicode versions for these, so a file's own library counts texts with them.
RARE = re.compile("[^\\x00-\u024f\u0370-\u0373\u0386-\u03ff\u0400-\u0481\u048a-\u04ff\u2010-\u2027\u20ac]")


class TokenCounter:
    """Counts tokens as the tokenizer file's own library does, without begin, end or padding tokens.

    ``.json`` files are read by tokenizers, ``.model`` by sentencepiece, ``.tiktoken`` by tiktoken.
    A plain byte-level BPE ``.json`` is also loaded into tiktoken, which gives the same tokens five
    times as fast; tokenizers then counts only texts with rare characters.
    """

    def __init__(self, path: str) -> None:
        kind = os.path.splitext(path)[1]
        fast = None
        if kind == ".json":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer
            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            own = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
            fast = _byte_level_ranks(path)
            self.count = (lambda text: own(text) if RARE.search(text) else fast(text)) if fast else own
        elif kind == ".tiktoken":
            with open(path, "rb") as file:
                self.count = _ranked({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}, {})
        elif kind == ".model":
            import sentencepiece
            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self.count = lambda text: len(pieces.encode(text))
        else:
            raise ValueError(f"unknown kind of tokenizer file: {path}")


def _ranked(ranks: dict[bytes, int], special: dict[str, int]) -> Callable[[str], int]:
    import tiktoken
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: len(encoding.encode(text, allowed_special="all"))


def _byte_level_ranks(path: str) -> Callable[[str], int] | None:
    """A fast counter for a plain byte-level BPE whose merges are in the order of their ids, else None."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    split, model, added = parts["pre_tokenizer"] or {}, parts["model"], parts["added_tokens"]
    if (parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
            or model["type"] != "BPE" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
        return None
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"]: t["id"] for t in added}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    return _ranked(ranks, special) if merged == sorted(set(merged)) else None


class _Lazy:
    """A counter that each task makes for itself when it first needs it."""

    def __init__(self, path: str) -> None:
        self.path, self.counter = path, None

    def __call__(self, texts: pa.Array) -> pa.Array:
        self.counter = self.counter or TokenCounter(self.path)
        return pa.array([self.counter.count(text.as_py() or "") for text in texts], pa.int64())


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of each text; NULL has as many as the empty text. The file must be readable on executors."""
    count = _Lazy(tokenizer)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return count(texts)

    return counted(text)


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file: counts are cached for exactly this vocabulary."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()[:16]


def cached_token_counts(docs: DataFrame, tokenizer: str, cache_path: str, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """(``id_col``, n_bytes, n_tokens) for every row, encoding each distinct new text once.

    Texts are known by the SHA-256 of their UTF-8 bytes, with NULL as the empty text; no other
    normalisation leaves a byte-level count unchanged. Counts are stored in ``cache_path`` under
    the tokenizer's version, and texts found there are not encoded again. Counts appended twice, by
    runs at the same time, are equal and read as one.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    path = f"{cache_path.rstrip('/')}/tokenizer={version}"
    new = keyed.groupBy("digest").agg(F.first("text").alias("text"))
    if exists(spark, path):
        new = new.join(_known(spark, path), "digest", "left_anti")

    count = _Lazy(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), count(batch.column(1))], ["digest", "n_tokens"])

    new.mapInArrow(run, "digest binary, n_tokens long").write.mode("append").parquet(path)
    return keyed.select(id_col, "n_bytes", "digest").join(_known(spark, path), "digest").drop("digest")


def _known(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("digest binary, n_tokens long").parquet(path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
