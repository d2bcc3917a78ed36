"""Find benchmark items that leaked into documents.

An item is compared with windows of its own length in words, and with the whole text if that is
shorter, as when a document is an item without its last words. Item and window are SimHash
fingerprints of their weighted five-word shingles. Fingerprints are cut into eight blocks of eight
bits; if two fingerprints differ in at most 15 bits, at least one block differs in at most one bit,
so looking each block up with its one-bit neighbours finds every item within that radius. Found
pairs are confirmed by the exact weighted similarity of their shingles.

Only windows that share a shingle with an item are fingerprinted: no other window can have any
similarity with it. The items are broadcast in parts of bounded size, one pass over the documents
for each part. How many items share a shingle, and so its weight, is counted over all of them first;
the counts go into a table of fixed size, so the parts do not change what is found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from harmonia.llm.words import LETTERS, hash_words, shingle, text_slices

SHINGLE_WORDS = 5
RADIUS = 15
BLOCKS = 8
SIEVE_BITS = 22
#: Shingles whose hashes agree in this many bits share a weight, that of the one in most items.
WEIGHT_BITS = 20
#: Items broadcast at once; their characters are bounded too.
MAX_ITEMS, MAX_CHARS = 20_000, 64 << 20
_NEAR = np.array([0, *(1 << b for b in range(8))], np.uint8)


def bit_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each shingle's weight, signed by the 64 bits of its hash."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
    return (2 * bits - 1) * weights[:, None].astype(np.float32)


@dataclass
class Items:
    """Benchmark items of one length, with a block index over their fingerprints."""

    ids: list[int]
    shingles: list[np.ndarray]
    blocks: np.ndarray  # (items, 8) bytes of the fingerprints

    def __post_init__(self) -> None:
        n = len(self.ids)
        self.index = []
        for b in range(BLOCKS):
            values = (self.blocks[:, b, None] ^ _NEAR).ravel()
            order = np.argsort(values, kind="stable")
            self.index.append((np.searchsorted(values[order], np.arange(257)), np.repeat(np.arange(n), len(_NEAR))[order]))

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, item) whose fingerprints differ in at most RADIUS bits."""
        found = []
        for b, (starts, items) in enumerate(self.index):
            low, high = starts[prints[:, b]], starts[prints[:, b].astype(int) + 1]
            sizes = high - low
            window = np.repeat(np.arange(len(prints)), sizes)
            at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
            found.append(window * len(self.ids) + items[at])
        window, item = np.divmod(np.unique(np.concatenate(found)), len(self.ids))
        near = np.bitwise_count(prints[window] ^ self.blocks[item]).sum(axis=1) <= RADIUS
        return window[near], item[near]


@dataclass
class Weights:
    """Shingles that many items share weigh less; one that no other item has weighs most."""

    items: int
    known: np.ndarray  # sorted leading bits of the shared shingles
    counts: np.ndarray  # items that hold them

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        rare = np.full(len(hashes), np.log1p(self.items))
        if not len(self.known):
            return rare
        bits = hashes >> np.uint64(64 - WEIGHT_BITS)
        at = np.minimum(np.searchsorted(self.known, bits), len(self.known) - 1)
        return np.where(self.known[at] == bits, np.log1p(self.items / self.counts[at]), rare)


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in text_slices(batch.column(0)):
            words, firsts = hash_words(data, bounds, LETTERS)
            hashes, starts = shingle(words, firsts, SHINGLE_WORDS)
            sets = [np.unique(hashes[starts[i]: starts[i + 1]]).view(np.int64) for i in range(end - row)
                    if firsts[i + 1] - firsts[i] >= SHINGLE_WORDS]
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.list_(pa.int64()))], ["hashes"])


def shingle_weights(items: DataFrame) -> Weights:
    """Weights from the counts over all ``items``; at most 2^20 counts come to the driver."""
    sets = items.select("text").mapInArrow(_item_shingles, "hashes array<long>")
    shared = (sets.select(F.explode("hashes").alias("hash")).groupBy("hash").count().where("count > 1")
              .groupBy(F.shiftrightunsigned("hash", 64 - WEIGHT_BITS).alias("bits")).agg(F.max("count").alias("count"))
              .orderBy("bits").toArrow())
    return Weights(sets.count(), shared["bits"].to_numpy().astype(np.uint64), shared["count"].to_numpy())


class Benchmark:
    """Items by length, and which lengths each of their shingles occurs in."""

    def __init__(self, items: list[tuple[int, str]], weigh: Weights) -> None:
        texts = pa.array([text for _, text in items], pa.string())
        found = []
        for row, end, data, bounds in text_slices(texts):
            words, firsts = hash_words(data, bounds, LETTERS)
            hashes, starts = shingle(words, firsts, SHINGLE_WORDS)
            for i in range(end - row):
                if firsts[i + 1] - firsts[i] >= SHINGLE_WORDS:
                    found.append((items[row + i][0], int(firsts[i + 1] - firsts[i]), hashes[starts[i]: starts[i + 1]]))
        self.weigh = weigh
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        for _, _, hashes in found:
            self.sieve[hashes >> np.uint64(64 - SIEVE_BITS)] = True
        by_length, lengths = defaultdict(list), defaultdict(set)
        for item, length, hashes in found:
            by_length[length].append((item, hashes))
            for h in hashes.tolist():
                lengths[h].add(length)
        self.lengths = dict(lengths)
        self.by_length = {n: Items([i for i, _ in rows], [h for _, h in rows], np.concatenate(
            [np.packbits(bit_votes(h, self.weigh(h)).sum(axis=0) > 0)[None] for _, h in rows])) for n, rows in by_length.items()}

    def similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        """Weighted Jaccard similarity of two multisets of shingles."""
        kinds, where = np.unique(np.concatenate([a, b]), return_inverse=True)
        x, y = np.bincount(where[: len(a)], minlength=len(kinds)), np.bincount(where[len(a):], minlength=len(kinds))
        w = self.weigh(kinds)
        return float((w * np.minimum(x, y)).sum() / (w * np.maximum(x, y)).sum())

    def leaks(self, hashes: np.ndarray, least: float) -> list[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) for the best window of each item found in a text."""
        hits = np.flatnonzero(self.sieve[hashes >> np.uint64(64 - SIEVE_BITS)])
        wanted = defaultdict(list)
        for at in hits.tolist():
            for length in self.lengths.get(int(hashes[at]), ()):
                wanted[length].append(at)
        best: dict[int, tuple[int, int, int, float]] = {}
        for length, shared in wanted.items():
            size, items = min(length - SHINGLE_WORDS + 1, len(hashes)), self.by_length[length]
            for low, high in _stretches(np.array(shared), size, len(hashes)):
                part = hashes[low:high]
                sums = np.concatenate([np.zeros((1, 64)), np.cumsum(bit_votes(part, self.weigh(part)), axis=0, dtype=np.float64)])
                prints = np.packbits(sums[size:] - sums[:-size] > 1e-6, axis=1)
                for window, item in zip(*(x.tolist() for x in items.within_radius(prints))):
                    alike = self.similarity(part[window: window + size], items.shingles[item])
                    if alike >= least and alike > best.get(items.ids[item], (0, 0, 0, 0.0))[3]:
                        best[items.ids[item]] = (items.ids[item], low + window, size + SHINGLE_WORDS - 1, alike)
        return list(best.values())


def _stretches(shared: np.ndarray, size: int, n: int, longest: int = 1 << 14) -> Iterator[tuple[int, int]]:
    """Stretches of a text that hold every window of ``size`` shingles with a shared one.

    Long ones are cut into overlapping parts, so that memory stays bounded.
    """
    low, high = np.maximum(shared - size + 1, 0), np.minimum(shared + size, n)
    breaks = np.flatnonzero(low[1:] > high[:-1]) + 1
    for part_low, part_high in zip(low[np.concatenate([[0], breaks])], high[np.concatenate([breaks - 1, [-1]])]):
        for at in range(int(part_low), max(int(part_high) - size + 1, int(part_low)), longest):
            end = min(at + longest + size - 1, int(part_high))
            if end - at >= size:
                yield at, end


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", max_items: int = MAX_ITEMS) -> DataFrame:
    """(``id_col``, item_id, first_word, n_words, similarity): each item found in each document.

    Words are runs of letters and digits, A-Z lower-cased. An item with fewer than five words is
    too short to tell a leak from ordinary text and is never found, nor is a NULL one. A document
    without text leaks nothing. Repeated rows are reported for each row. At most about ``max_items``
    items are broadcast at once.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = items.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    parts = max(1, -(-2 * size["n"] // max_items), -(-size["chars"] // (MAX_CHARS // 2)))
    weigh, found = shingle_weights(items), []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        held = Benchmark([(r["item_id"], r["text"]) for r in rows], weigh)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, _, data, bounds in text_slices(batch.column(1)):
                    hashes, firsts = shingle(*hash_words(data, bounds, LETTERS), SHINGLE_WORDS)
                    marked = held.sieve[hashes >> np.uint64(64 - SIEVE_BITS)]
                    out = []
                    for i in np.unique(np.searchsorted(firsts, np.flatnonzero(marked), "right") - 1).tolist():
                        out += [(row + i, *leak) for leak in held.leaks(hashes[firsts[i]: firsts[i + 1]], similarity)]
                    if out:
                        at, item, first, words, alike = zip(*out)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(at)), pa.array(item, pa.int64()), pa.array(first, pa.int64()),
                             pa.array(words, pa.int64()), pa.array(alike, pa.float64())],
                            ["id", "item_id", "first_word", "n_words", "similarity"])

        found.append(docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
            run, "id long, item_id long, first_word long, n_words long, similarity double"))
    return reduce(DataFrame.union, found).withColumnRenamed("id", id_col)
