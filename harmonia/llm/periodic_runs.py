"""Find periodic runs of words: stretches that repeat one sequence of words at least four times.

A maximal pair is two equal word sequences whose words before and after them differ. If their
distance p is at most a third of their length, the stretch from the first one's start to the second
one's end repeats with period p, and since the pair is maximal, so is the stretch. So runs are read
off the maximal pairs and never need to be extended.

Maximal pairs come from the suffix array of a text's words. Its intervals of suffixes with a common
prefix form a tree, which is visited from the leaves up. Each interval holds its positions in order,
classed by the word to their left. When two intervals meet, positions of different classes are
paired if they are close enough.

Texts in which no five words recur closely enough for a run are told apart first, by hashes.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from harmonia.llm.words import hash_words, mix, shingle, text_slices

#: Least length of a run, in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: A pair of a run is at least this long: a period less than the run.
LEAST_PAIR = LEAST_WORDS - 1

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in order, and the common length of each with the one before it."""
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    ranks, size = [rank], 1
    while size < n and rank.max() < n:
        key = rank * (n + 1)
        key[:-size] += rank[size:]
        rank = np.unique(key, return_inverse=True)[1] + 1
        ranks.append(rank)
        size *= 2
    order = np.argsort(rank, kind="stable")
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        ranked = np.append(ranks[level], 0)
        same = (ranked[np.minimum(left, n)] == ranked[np.minimum(right, n)]) & (np.maximum(left, right) < n)
        step = same.astype(np.int64) << level
        left, right, common[1:] = left + step, right + step, common[1:] + step
    return order, common


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a text of numbered words, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    order, common = suffix_order(words)
    before = [-1, *words[:-1].tolist()]
    periods: dict[tuple[int, int], int] = {}

    def pair(first: int, second: int, length: int) -> None:
        stretch, period = (first, second + length), second - first
        periods[stretch] = min(period, periods.get(stretch, period))

    def meet(a: list[int], b: list[int], length: int) -> list[int]:
        """Join two sorted position lists whose suffixes have ``length`` words in common.

        Positions of one sequence that lie within a third of its length are evenly spaced, and all
        but the first have the same word to their left. So one look at either side tells the classes.
        """
        (few, many), reach = sorted((a, b), key=len), length // (LEAST_PERIODS - 1)
        for at in few:
            place = bisect_left(many, at)
            first = bisect_left(many, at - reach, 0, place)
            if first < place and before[many[first]] != before[at]:
                pair(many[first], at, length)
            while place < len(many) and many[place] - at <= reach and before[many[place]] != before[at]:
                pair(at, many[place], length)
                place += 1
        for at in few:
            insort(many, at)
        return many

    open_: list[tuple[int, list[int]]] = []
    shared = common.tolist() + [0]
    for i in np.flatnonzero((common >= LEAST_PAIR) | (np.append(common[1:], 0) >= LEAST_PAIR)).tolist():
        node, length = [int(order[i])], shared[i + 1]
        while open_ and open_[-1][0] > length:
            depth, held = open_.pop()
            node = meet(held, node, depth)
        if open_ and open_[-1][0] == length:
            open_[-1] = (length, meet(open_[-1][1], node, length))
        elif length >= LEAST_PAIR:
            open_.append((length, node))
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def may_hold_runs(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For consecutive texts: False where no run is possible.

    In a run of period p, at least 3p - 4 neighbouring five-word sequences recur p words later.
    """
    hashes, firsts = shingle(*hash_words(data, bounds, lower=False), LEAST_PAIR)
    found = np.zeros(len(bounds) - 1, bool)
    if not len(hashes):
        return found
    owner = np.repeat(np.arange(len(found)), np.diff(firsts))
    keys = hashes ^ mix(owner.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    gap = np.zeros(len(keys), np.int64)
    gap[order[:-1][again]] = np.diff(order)[again]
    recurs = np.flatnonzero(gap)
    if len(recurs):
        starts = np.flatnonzero((np.diff(recurs, prepend=-2) > 1) | (np.diff(owner[recurs], prepend=-1) != 0))
        sizes = np.diff(np.append(starts, len(recurs)))
        enough = sizes >= (LEAST_PERIODS - 1) * np.minimum.reduceat(gap[recurs], starts) - LEAST_PERIODS
        found[owner[recurs[starts[enough]]]] = True
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words outside all runs and those of each run's first period, unless another run drops them."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period: start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in text_slices(batch.column(1)):
            possible, raw, found, collapsed = may_hold_runs(data, bounds), data.tobytes(), [], []
            for i in range(end - row):
                words, runs = raw[bounds[i]: bounds[i + 1]].split(), []
                if possible[i]:
                    numbers: dict[bytes, int] = {}
                    runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                collapsed.append(b" ".join(without_repeats(words, runs) if runs else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array(found, _RUN_TYPE), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, runs, collapsed) for every row.

    ``runs`` lists every run by start and period: its first word, its length in words and its least
    period. A run has at least six words and four periods. ``collapsed`` is the text with only the
    first period of each run left, its words joined by single spaces. Words are split at ASCII white
    space and compared exactly. An empty or NULL text has no runs and an empty collapsed text. Rows
    are judged on their own, also if ids repeat or are missing; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_search, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col))
