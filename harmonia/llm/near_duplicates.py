"""Near-duplicate documents by one-permutation MinHash, with every link confirmed on full texts.

1. Each text's word shingles are hashed once. The top bits of a shingle's hash choose one of 128
   bins and a bin keeps its least hash (one permutation). Empty bins copy a filled bin, each bin
   probing the others in its own random order (optimal densification), so short texts work too.
2. Four bins form a band. Texts with an equal band share a bucket; texts at 80 % similarity share
   at least one of 32 with probability 1 - 5e-8.
3. A bucket gives stars of candidate edges, each member to the bucket's least and greatest id, so
   candidates grow with a bucket's members, not with its pairs. Members linked to neither centre get
   two more, the ends of another order of the ids that differs from band to band.
4. Candidates are confirmed on their full shingle sets, and connected components of the confirmed
   links give each document its group.
5. Buckets that still hold several groups, such as texts filled in from one template, are searched
   exactly: their texts' shingles are put in order, rarest first, and two texts are compared if they
   share one early enough for the shingles from there on to reach the similarity. Shingles of the
   template come last and too late, so they make no candidates.

Texts with equal shingle sets are linked by the set's digest and go on as one representative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from harmonia.llm.tables import join_few, stored, with_extremes
from harmonia.llm.words import fold, hash_words, mix, shingle, text_slices

BINS, ROWS = 128, 4
BANDS = BINS // ROWS
_PROBES = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=0)


def distinct_shingles(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For slices of a text column: the first row, and each row's sorted distinct shingle hashes."""
    for row, _, data, bounds in text_slices(column):
        hashes, firsts = shingle(*hash_words(data, bounds), size)
        yield row, [np.unique(hashes[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 128 densified bin minima for each non-empty set of sorted hashes."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate(sets)
    cell = owner * BINS + (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    filled = np.zeros(len(sets) * BINS, bool)
    least = np.zeros(len(sets) * BINS, np.uint64)
    filled[cell[first]], least[cell[first]] = True, hashes[first]
    empty, out = np.flatnonzero(~filled), least.copy()
    for probe in _PROBES:
        if not len(empty):
            break
        source = empty // BINS * BINS + probe[empty % BINS]
        found = filled[source]
        out[empty[found]] = least[source[found]]
        empty = empty[~found]
    return out.reshape(len(sets), BINS)


def _fingerprint(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in distinct_shingles(batch.column(1), size):
                counts = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(counts)
                digests, bands = [None] * len(sets), [None] * len(sets)
                if len(full):
                    kept = [sets[i] for i in full]
                    minima = signatures(kept)
                    keys = np.stack([fold(minima[:, b * ROWS: (b + 1) * ROWS]) + np.uint64(b) for b in range(BANDS)], 1)
                    keys = mix(keys).view(np.int64)
                    for i, s, k in zip(full, kept, keys):
                        digests[i] = np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes()
                        bands[i] = k
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(counts), pa.array(digests, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "bands"])
    return run


def _shingle_sets(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in distinct_shingles(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["id", "shingles"])
    return run


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in the links (a, b); a component is named by its least id.

    Alternates large-star and small-star steps, which join neighbours to the least one seen, until
    only stars are left. The rounds grow with the logarithm of a component's width.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = stored(_star(_star(both, F.col("v") > F.col("u")), F.lit(True)), "links")
        roots = edges.select("v").distinct()
        if edges.select("u").union(roots).groupBy("u").count().where("count > 1").isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(roots.select("v", "v"))


def _star(edges: DataFrame, moved: Column) -> DataFrame:
    """Link each moved neighbour v of u, and u itself, to the least id among u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    spread = least.withColumn("s", F.explode(F.sequence(F.lit(0), F.lit(3))))
    joined = edges.withColumn("s", F.pmod(F.xxhash64("v"), F.lit(4)).cast("int")).join(spread, ["u", "s"])
    moves = joined.where(moved).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moves.union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets' intersection is at least ``percent`` % of their
    union; a component is named by its least id, and that document is kept. A text with fewer
    words than a shingle is one shingle. An empty or NULL text has none and is linked with nothing.
    Each row is judged by its own text, also if ids repeat. A row without an id is kept, with a
    NULL component, and no other row is compared with it. Other columns are ignored. Words are
    split at ASCII white space, A-Z lower-cased.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(texts.mapInArrow(_fingerprint(shingle_words),
                                     "id long, n_shingles long, digest binary, bands array<long>"), "fingerprints")
    known = prints.where("id is not null and n_shingles > 0")
    distinct = stored(known.groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "distinct")
    turned = F.col("id").bitwiseXOR(F.col("band"))  # another order of the ids in each band
    buckets = stored(with_extremes(distinct.select("id", F.explode("bands").alias("band")), "band", "id",
                                   F.min(turned).alias("low"), F.max(turned).alias("high")), "buckets")
    sets = stored(texts.join(buckets.select("id").distinct(), "id", "left_semi")
                  .mapInArrow(_shingle_sets(shingle_words), "id long, shingles array<long>"), "shingle-sets")

    links = stored(confirmed(_spokes(buckets, F.col("least"), F.col("most")), sets, percent), "links")
    ends = links.union(links.select("b", "a"))
    apart = (buckets.join(ends.select(F.col("a").alias("least"), F.col("b").alias("id")), ["least", "id"], "left_anti")
             .join(ends.select(F.col("a").alias("most"), F.col("b").alias("id")), ["most", "id"], "left_anti")
             .where("id != least and id != most"))
    more = stored(confirmed(_spokes(apart, F.col("low").bitwiseXOR(F.col("band")), F.col("high").bitwiseXOR(F.col("band"))),
                            sets, percent), "links")
    groups = connected_components(links.union(more))
    missed = stored(confirmed(_crowded_pairs(buckets, groups, sets, percent), sets, percent), "links")
    if not missed.isEmpty():
        groups = connected_components(missed.union(groups.where("id != component_id").select("component_id", "id")))
    named = distinct.join(groups, "id", "left").select("digest", F.coalesce("component_id", "id").alias("component_id"))
    return (prints.select("id", "n_shingles", "digest").join(named, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _spokes(buckets: DataFrame, *centres: Column) -> DataFrame:
    """Edges (a, b) from the centres of each bucket to its members."""
    return buckets.select(F.explode(F.array(*centres)).alias("a"), F.col("id").alias("b"))


def _crowded_pairs(buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between groups that share a bucket; no pair that is similar enough is missing.

    Counted from its end, the rarest shingle that two texts share has at least as many shingles left
    in either text as they have in common. So it limits how long the other text can be (``longest``).
    """
    members = (buckets.select("id", "band").join(groups, "id", "left")
               .select("id", "band", F.coalesce("component_id", "id").alias("component")))
    mixed = members.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    crowd = stored(members.join(mixed.select("band"), "band", "left_semi").select("id", "component").distinct(), "crowd")
    sizes = crowd.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    held = crowd.join(sizes, "component").join(sets, "id").select(
        "id", "component", "size", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    from_end = Window.partitionBy("id").orderBy(F.desc("texts"), F.desc("shingle"))
    early = stored(join_few(held, shared, "shingle", "id").withColumn("left", F.row_number().over(from_end))
                   .withColumn("longest", F.expr(f"left * {100 + percent} div {percent} - n"))
                   .where(100 * F.col("longest") >= percent * F.col("n"))
                   .select("shingle", "id", "component", "size", "n", "longest"), "early-shingles")
    # Two texts of one group need no comparison, so each pair has a text outside the shingle's largest group.
    most = (early.groupBy("shingle").agg(F.min("n").alias("shortest"), F.max(F.struct("size", "component")).alias("main"),
                                         F.min("component").alias("x"), F.max("component").alias("y"))
            .where("x < y").select("shingle", "shortest", F.col("main.component").alias("main")))
    rows = join_few(early, most, "shingle", "id").where("longest >= shortest")
    left, right = rows.where("component != main").alias("l"), rows.alias("r")
    fits = F.expr("l.shingle = r.shingle and l.component != r.component and l.n <= r.longest and r.n <= l.longest")
    return left.join(right, fits).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b), a < b, whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    enough = 100 * both >= percent * (F.size("x") + F.size("y") - both)
    ordered = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return ordered.join(left, "a").join(right, "b").where(enough).select("a", "b")
