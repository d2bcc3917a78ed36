"""Mine hard negatives: for an anchor and each of its positives, the rows of other labels that score
almost as high.

A row's score is its inner product with the anchor. Candidates are dealt into blocks, and each block
is indexed by a cover tree. There every vector x of norm at most m gets one more component,
sqrt(m^2 - |x|^2), so that all have norm m, and the anchor gets 0. A smaller distance to the anchor
then is a higher inner product. A node covers its rows within a radius around one of them, and its
children cover them within half of that. So a node's centre and radius bound the scores of all its
rows from both sides.

A search goes down from the best bound. It skips nodes that lie outside the wanted window of scores,
scores the rows of leaves exactly, and ends when no bound reaches the worst row found.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from harmonia.llm.tables import stored

#: Components of a block's vectors, such as 8192 vectors of 64, and anchors that meet a block at once.
BLOCK_VALUES, GROUP = 1 << 19, 512
#: Most rows of a usual leaf, and children of a node. Rows that are all far apart make a larger leaf.
LEAF, CHILDREN = 32, 64


@dataclass
class CoverTree:
    """Rows in the order of the tree's leaves, and its nodes, parents first."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norm: np.ndarray  # the greatest squared norm of a vector
    centres: np.ndarray  # the vector in the middle of each node
    radii: np.ndarray
    rows: np.ndarray  # each node's first row, and the end of its rows
    children: np.ndarray  # each node's first child, and the end of its children

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        squares = (vectors ** 2).sum(axis=1)
        lifted = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
        away = lambda rows, centre: np.sqrt(((lifted[rows] - lifted[centre]) ** 2).sum(axis=1))
        order, nodes, radii, children = np.arange(len(ids)), [(0, len(ids), 0)], [], []
        for low, high, centre in nodes:  # grows while it is read
            rows = order[low:high].copy()
            near = away(rows, centre)
            radius, owner, centres = near.max(), np.zeros(len(rows), np.int64), [centre]
            while len(rows) > LEAF and len(centres) < CHILDREN and near.max() > radius / 2:
                centres.append(rows[near.argmax()])
                distance = away(rows, centres[-1])
                owner[distance < near] = len(centres) - 1
                near = np.minimum(near, distance)
            first = len(nodes)
            if len(centres) > 1 and near.max() <= radius / 2:
                order[low:high] = rows[np.argsort(owner, kind="stable")]
                ends = low + np.cumsum(np.bincount(owner, minlength=len(centres)))
                nodes += [(int(a), int(b), c) for a, b, c in zip([low, *ends[:-1]], ends, centres) if a < b]
            radii.append(radius)
            children.append((first, len(nodes)))
        return cls(ids[order], labels[order], vectors[order], squares.max(), vectors[[c for _, _, c in nodes]], np.array(radii),
                   np.array([(low, high) for low, high, _ in nodes]), np.array(children))

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, **vars(self))
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)


class Search:
    """Searches of one tree for one anchor."""

    def __init__(self, tree: CoverTree, anchor: int, label: int, vector: np.ndarray) -> None:
        size = tree.vectors.shape[1]
        square = (vector ** 2).sum()
        self.tree, self.anchor, self.label = tree, anchor, label
        self.vector = np.concatenate([vector[:size], np.zeros(max(size - len(vector), 0))])
        whole = tree.norm + square
        distance = np.sqrt(np.maximum(whole - 2 * (tree.centres @ self.vector), 0))
        slack = 1e-7 * whole  # for rounding: a square root doubles the relative error near 0
        self.most = ((whole - np.maximum(distance - tree.radii, 0) ** 2) / 2 + slack).tolist()
        self.least = ((whole - (distance + tree.radii) ** 2) / 2 - slack).tolist()
        self.scores: dict[int, np.ndarray] = {}

    def best(self, limit: int, alike: bool, low: float = -math.inf, high: float = math.inf) -> list[tuple[float, int]]:
        """The ``limit`` best (-score, id) with ``low`` <= 100 * score <= ``high``; equal scores come by id.

        They have the anchor's label if ``alike``, else another one. The anchor itself is left out.
        """
        tree, found, heap = self.tree, [], [(-self.most[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if len(found) == limit and bound > found[-1][0]:
                break
            first, end = tree.children[node]
            for child in range(first, end):
                if 100 * self.most[child] >= low and 100 * self.least[child] <= high:
                    heapq.heappush(heap, (-min(self.most[child], high / 100 + abs(high) * 1e-9), child))
            if first == end:
                a, b = tree.rows[node]
                if node not in self.scores:
                    self.scores[node] = tree.vectors[a:b] @ self.vector
                scores, ids = self.scores[node], tree.ids[a:b]
                fits = np.flatnonzero(((tree.labels[a:b] == self.label) == alike) & (ids != self.anchor)
                                      & (100 * scores >= low) & (100 * scores <= high))
                top = fits[np.lexsort((ids[fits], -scores[fits]))[:limit]]
                found = sorted(found + list(zip((-scores[top]).tolist(), ids[top].tolist())))[:limit]
        return found


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    out = np.zeros((len(sizes), sizes.max()))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.combine_chunks()
    tree = CoverTree.build(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"].chunk(0)))
    return pa.table({"block": rows["block"].slice(0, 1), "tree": pa.array([tree.to_bytes()])})


def _search(limit: int, percents: tuple[int, int]):
    """Search each row's tree for its anchors: rows of their label, or negatives where they have positives."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, anchors in zip(batch.column(0), batch.column(1)):
                tree, out = CoverTree.from_bytes(tree.as_py()), []
                for a in anchors:
                    search = Search(tree, a["id"].as_py(), a["label"].as_py(), a["vector"].values.to_numpy())
                    if a["positives"].as_py() is None:
                        out += [(search.anchor, None, None, i, -s) for s, i in search.best(limit, True)]
                    for p in a["positives"].as_py() or ():
                        low, high = (percent * p["score"] for percent in percents)
                        out += [(search.anchor, p["id"], p["score"], i, -s) for s, i in search.best(limit, False, low, high)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                        pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()))],
                        ["anchor_id", "positive_id", "positive_score", "id", "score"])
    return run


def _found(trees: DataFrame, anchors: DataFrame, blocks: int, groups: int, limit: int, percents: tuple[int, int]) -> DataFrame:
    """The best ``limit`` rows over all blocks, for each anchor and positive; every tree meets every group of anchors once."""
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    grouped = (anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
               .agg(F.collect_list(F.struct("id", "label", "vector", "positives")).alias("anchors"))
               .withColumn("block", each(blocks)))
    met = trees.withColumn("group", each(groups)).join(grouped, ["block", "group"])
    found = met.select("tree", "anchors").mapInArrow(
        _search(limit, percents), "anchor_id long, positive_id long, positive_score double, id long, score double")
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= limit)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` best other rows of its label. For each of them come the
    ``negatives`` best rows of other labels that score from ``least_percent`` to ``most_percent`` of the
    positive's score, fewer if there are not as many. Equal scores come by smaller id.

    Rows without an id, label or vector take no part, nor do those with a component that is NULL or
    not finite. Of rows that share an id only the one with the greatest label and vector counts.
    Vectors of different lengths are filled up with zeros. Other columns are ignored. Scores of whole
    numbers are exact below 2^53 / 100.
    """
    vector = F.col(vector_col).cast("array<double>")
    known = rows.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), vector.alias("vector"),
                                                                         F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
    known = known.where(F.col("id").isNotNull() & F.col("row.label").isNotNull() & F.col("row.vector").isNotNull())
    known = known.where(~F.exists("row.vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    table = stored(known.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*"), "vectors")
    size = table.agg(F.sum(F.size("vector") + 1).alias("values"), F.count_if("anchor").alias("anchors")).first()
    blocks, groups = max(1, -(-(size["values"] or 0) // BLOCK_VALUES)), max(1, -(-size["anchors"] // GROUP))
    trees = stored(table.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
                   .groupBy("block").applyInArrow(_build, "block long, tree binary"), "cover-trees")
    anchors = table.where("anchor").select("id", "label", "vector")
    percents, none = (least_percent, most_percent), F.lit(None).cast("array<struct<id: long, score: double>>")
    alike = stored(_found(trees, anchors.withColumn("positives", none), blocks, groups, positives, percents), "positives")
    held = alike.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _found(trees, anchors.join(held, anchors["id"] == held["anchor_id"]), blocks, groups, negatives, percents)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
