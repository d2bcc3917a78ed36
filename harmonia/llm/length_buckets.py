"""Pack texts into batches of similar length with the least possible padding.

The global histogram of lengths has at most one row per length, so dynamic programming finds the
bucket boundaries with the least padding exactly. Inside a bucket, batches are cut by token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from harmonia.llm.tables import stored, with_positions


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending. Each bucket pads its texts to its upper bound.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths.astype(np.float64))])
    least = np.full(n + 1, np.inf)
    least[0], choices = 0, []
    for _ in range(min(buckets, n)):
        now, choice = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        now[0] = 0
        for end in range(1, n + 1):
            padding = least[:end] + (rows[end] - rows[:end]) * lengths[end - 1] - (tokens[end] - tokens[:end])
            choice[end] = int(padding.argmin())
            now[end] = padding[choice[end]]
        least = now
        choices.append(choice)
    bounds, end = [], n
    for choice in reversed(choices):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = choice[end]
    return bounds[::-1]


def pack(lengths: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens", buckets: int = 8,
         max_length: int = 2048, batch_tokens: int = 1 << 16, spread: int = 1024) -> DataFrame:
    """One row per piece: ``id_col``, piece, first_token, n_tokens, bucket, padded_length, batch, slot.

    A text longer than ``max_length`` is cut into pieces, so no token is lost. Batches of a bucket
    are numbered from 0 and hold ``batch_tokens`` // padded_length pieces, the last one the rest. A
    text without tokens, or of unknown length, has one piece of 0 tokens and no bucket or batch.
    Rows that repeat an id are packed as separate texts. Other columns are ignored.
    """
    tokens = F.coalesce(F.col(length_col), F.lit(0)).cast("long")
    first = F.col("piece") * max_length
    pieces = stored(
        lengths.select(id_col, tokens.alias("all"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.greatest(tokens, F.lit(1)) - 1) / max_length))).alias("piece"))
        .select(id_col, "piece", first.alias("first_token"), F.least(F.lit(max_length), F.col("all") - first).alias("n_tokens")),
        "pieces")
    histogram = pieces.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").collect()
    bounds = best_boundaries(np.array([r["n_tokens"] for r in histogram], int), np.array([r["count"] for r in histogram]),
                             buckets) or [max_length]
    bucket = sum((F.col("n_tokens") > bound).cast("int") for bound in bounds)
    placed = with_positions(
        pieces.withColumn("bucket", F.when(F.col("n_tokens") > 0, bucket).otherwise(-1)), ["bucket"],
        F.pmod(F.xxhash64(id_col, "piece"), F.lit(spread)), [F.col(id_col), F.col("piece")], "at")
    padded = F.get(F.array(*[F.lit(b) for b in bounds]), F.col("bucket"))
    rows = F.floor(F.lit(max(batch_tokens, max_length)) / F.col("padded_length"))
    return (placed.withColumn("padded_length", F.when(F.col("bucket") >= 0, padded))
            .select(id_col, "piece", "first_token", "n_tokens", F.when(F.col("bucket") >= 0, F.col("bucket")).alias("bucket"),
                    "padded_length", F.floor(F.col("at") / rows).alias("batch"), (F.col("at") % rows).alias("slot")))
