"""A factorisation machine that scores texts for quality.

A text's features are its distinct words, hashed to 2^16 slots, shares of character classes, the
share of distinct words, its mean word length, and numeric metadata columns if given. The score is
``b + w.x + 1/2 * sum_f((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)`` through a sigmoid: all pairwise
interactions, of low rank, in time linear in the text.

The model is fitted on a bounded sample of labelled texts; every text is scored inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from harmonia.llm.words import LETTERS, hash_words, text_slices

SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"#*$%&<>", b"|", b"!",
            b".,;:?", b"\n", b" \t\r\x0b\x0c", bytes(range(0x80, 0x100))]
_CLASS = np.full(256, len(_CLASSES), np.int64)
for _i, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _i
STRUCTURE = len(_CLASSES) + 1 + 3


def features(texts: pa.Array, metadata: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of texts: feature slots, their values, and each text's first index in them.

    Every text has the structure features, so an empty text has some too. NULL metadata is 0.
    """
    more = [np.log1p(np.clip(np.nan_to_num(m.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)), 0, None)) / 10
            for m in metadata]
    for row, end, data, bounds in text_slices(texts):
        n = end - row
        size = np.diff(bounds)
        hashes, firsts = hash_words(data, bounds, LETTERS)
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
        words = [np.unique(slots[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
        total, kinds = np.diff(firsts), np.array([len(w) for w in words])
        spread = np.bincount(np.repeat(np.arange(n) * (len(_CLASSES) + 1), size) + _CLASS[data],
                             minlength=n * (len(_CLASSES) + 1)).reshape(n, -1) / np.maximum(size, 1)[:, None]
        dense = np.column_stack([spread, kinds / np.maximum(total, 1), size / np.maximum(total, 1) / 20,
                                 np.log1p(size) / 10, *[m[row:end] for m in more]]).astype(np.float32)
        extra = np.arange(SLOTS, SLOTS + dense.shape[1], dtype=np.int32)
        starts = np.concatenate([[0], np.cumsum(kinds + len(extra))])
        index, value = np.empty(starts[-1], np.int32), np.empty(starts[-1], np.float32)
        for i, w in enumerate(words):
            a, b = starts[i], starts[i] + len(w)
            index[a:b], value[a:b] = w, 1 / np.sqrt(max(len(w), 1))
            index[b: b + len(extra)], value[b: b + len(extra)] = extra, dense[i]
        yield index, value, starts


@dataclass
class FactorizationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The margin of each text, and its sums of factor * value."""
        scaled = self.factors[index] * value[:, None]
        sums = np.add.reduceat(scaled, starts[:-1])
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), starts[:-1])
        linear = np.add.reduceat(self.linear[index] * value, starts[:-1])
        return self.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - squares), sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, steps: int = 600,
        rate: float = 0.1, decay: float = 1e-4, batch: int = 64) -> FactorizationMachine:
    """Fit by AdaGrad on the log loss, in about ``steps`` steps whatever the number of rows. Rows of one class, or none, give that class's share as score."""
    rng = np.random.default_rng(11)
    width = SLOTS + max([STRUCTURE, *(int(i[-1]) + 1 - SLOTS for i, _ in rows)])
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(width, np.float32),
                                 rng.normal(0, 0.05, (width, rank)).astype(np.float32))
    if len(set(labels.tolist())) < 2:
        model.factors[:] = 0
        return model
    seen_w, seen_v, seen_b = np.full(width, 1e-3, np.float32), np.full((width, rank), 1e-3, np.float32), 1e-3
    for _ in range(max(1, round(steps * batch / len(rows)))):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = order[at: at + batch]
            index = np.concatenate([rows[i][0] for i in part])
            value = np.concatenate([rows[i][1] for i in part])
            sizes = np.array([len(rows[i][0]) for i in part])
            margin, sums = model.margins(index, value, np.concatenate([[0], np.cumsum(sizes)]))
            error = ((_sigmoid(margin) - labels[part]) / len(part)).astype(np.float32)
            each = np.repeat(error, sizes) * value
            used, where = np.unique(index, return_inverse=True)
            step_w = np.bincount(where, each, len(used)) + decay * model.linear[used]
            pull = each[:, None] * (np.repeat(sums, sizes, axis=0) - model.factors[index] * value[:, None])
            step_v = np.stack([np.bincount(where, pull[:, f], len(used)) for f in range(rank)], 1) + decay * model.factors[used]
            seen_w[used] += step_w ** 2
            seen_v[used] += step_v ** 2
            seen_b += float(error.sum()) ** 2
            model.linear[used] -= rate * step_w / np.sqrt(seen_w[used])
            model.factors[used] -= rate * step_v / np.sqrt(seen_v[used])
            model.bias -= rate * float(error.sum()) / seen_b ** 0.5
    return model


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality", max_labelled: int = 6000) -> FactorizationMachine:
    """Fit on at most ``max_labelled`` labelled texts, those with the least hashed ids.

    Only their features reach the driver. Rows without an id or label are not used.
    """
    sample = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("__id"), F.col(label_col).cast("double").alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(max_labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for index, value, starts in features(batch.column(1), batch.columns[2:]):
                n, cuts = len(starts) - 1, pa.array(starts, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.ListArray.from_arrays(cuts, pa.array(index)),
                     pa.ListArray.from_arrays(cuts, pa.array(value))], ["label", "index", "value"])
                row += n

    found = (docs.join(F.broadcast(sample), F.col(id_col) == F.col("__id"))
             .select("__label", text_col, *metadata)
             .mapInArrow(run, "label double, index array<int>, value array<float>").toPandas())
    return fit(list(zip(found["index"], found["value"])), found["label"].to_numpy(float))


def score(model: FactorizationMachine, text: Column, *metadata: Column) -> Column:
    """The probability of label 1 for each text; NULL reads as an empty text."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array, *more: pa.Array) -> pa.Array:
        parts = [_sigmoid(model.margins(*rows)[0]) for rows in features(texts, list(more))]
        return pa.array(np.concatenate(parts).astype(float) if parts else np.empty(0))

    return scored(text, *metadata)
