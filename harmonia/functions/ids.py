"""Repeatable surrogate ids without a global sort.

Over the distinct keys of one partner, bucket ``b`` is the first three hex digits of
``md5(key)`` (0-4095) and ``seq = (rank of the key among the partner's keys in bucket b, in
binary text order) * 4096 + b``. The id is ``seq*100 + p`` (layout A) or
``(seq*100 + o)*100 + p`` (layout B), where ``p`` is the partner's registry number and ``o``
a per-source offset, so ``id % 100`` names the partner and ``(id div 100) % 100`` the
source. The window is partitioned by (partner, bucket), so even the largest site is spread
over 4096 tasks' worth of groups, and the result does not depend on how input is split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.registry import partner_number

N_BUCKETS = 4096


def bucket_of(key: Column) -> Column:
    """Bucket 0-4095 of a key; a NULL key hashes as ''."""
    return F.conv(F.substring(F.md5(F.coalesce(key, F.lit(""))), 1, 3), 16, 10).cast("long")


def id_from_seq(
    seq: Column, partner: Column, partners: Mapping[str, int], offset: int | Column | None
) -> Column:
    p = partner_number(partner, partners)
    if offset is None:
        return seq * F.lit(100) + p
    o = offset if isinstance(offset, Column) else F.lit(offset)
    return (seq * F.lit(100) + o.cast("long")) * F.lit(100) + p


def mint_ids(
    keys: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    partners: Mapping[str, int],
    offset: int | Column | None = None,
    hash_col: Column | None = None,
    group_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per distinct (partner, *group_cols, *key_cols) of ``keys`` with a repeatable id.

    ``hash_col`` is the text hashed for the bucket (the single key column by default);
    ``group_cols`` split a partner's keys into independent id spaces (such as one per vital
    measure, each with its own offset); ``extra_aggs`` are aggregates computed per key, such
    as a least SOURCE.

    Keys are first combined map-side (a partial aggregate), so copies of a key cross the
    network once per task however many rows repeat it, then the distinct keys are
    redistributed by (partner, group, bucket) for the numbering window.
    """
    key_cols = list(key_cols)
    group_cols = list(group_cols)
    if hash_col is None:
        if len(key_cols) != 1:
            raise ValueError("hash_col is required for composite keys")
        hash_col = F.col(key_cols[0])
    staged = keys.withColumn("_b", bucket_of(hash_col))
    parts = ["partner", *group_cols, "_b"]
    aggs = list(extra_aggs) or [F.count(F.lit(1)).alias("_n")]
    distinct = staged.groupBy(*parts, *key_cols).agg(*aggs).repartition(*parts)
    seq = _seq(F.row_number(), parts, key_cols)
    out = distinct.withColumn(id_col, id_from_seq(seq, F.col("partner"), partners, offset))
    return out.drop("_b", "_n")


def _seq(rank_fn: Column, parts: Sequence[str], key_cols: Sequence[str]) -> Column:
    order = [F.col(c).asc_nulls_first() for c in key_cols]
    w = Window.partitionBy(*parts).orderBy(*order)
    return (rank_fn.over(w) - 1).cast("long") * F.lit(N_BUCKETS) + F.col("_b")


def with_ids_in_place(
    facts: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    partners: Mapping[str, int],
    offset: int | Column | None = None,
    hash_col: Column | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Every row of ``facts`` with the id :func:`mint_ids` gives its key over the same rows.

    ``dense_rank`` over (partner, *group_cols, bucket) ordered by key counts distinct keys the
    way ``row_number`` does over the collapsed keys, so the ids are equal; a fact table that is
    its own key population thus gets its ids with no crosswalk to build and join back. Rows
    with a NULL key keep theirs (it ranks first in its bucket).

    Every copy of a key meets in one window task, so use this only for keys known to be
    unique or nearly so; :func:`mint_ids` combines copies before shuffling instead.
    """
    key_cols = list(key_cols)
    if hash_col is None:
        if len(key_cols) != 1:
            raise ValueError("hash_col is required for composite keys")
        hash_col = F.col(key_cols[0])
    staged = facts.withColumn("_b", bucket_of(hash_col))
    seq = _seq(F.dense_rank(), ["partner", *group_cols, "_b"], key_cols)
    return staged.withColumn(id_col, id_from_seq(seq, F.col("partner"), partners, offset)).drop("_b")
