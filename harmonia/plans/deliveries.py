"""Deliveries of single sites: replace a site's rows in a stored table, and compare two deliveries.

A stored table is a folder of deliveries. Each is written to a new run folder, and one appended file
then names, for every site it replaces, the folder that holds the site's current rows. Readers follow
that list, so a job that stops midway leaves the old rows, and taking in a delivery twice changes
nothing. Replaced deliveries stay until their owner deletes them.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harmonia.plans.storage import exists, new_run

CURRENT_SCHEMA = "partner string, folder string, taken_in double"


def take_in(rows: DataFrame, root: str, sites: Iterable[str]) -> None:
    """Make ``rows`` all that the table in ``root`` holds of ``sites``; other sites' rows stay as they are.

    Rows of any other site in the delivery are an error. A site without rows has none afterwards.
    """
    spark, folder, sites = rows.sparkSession, new_run(root), sorted(set(sites))
    rows.write.parquet(folder)
    others = spark.read.schema(rows.schema).parquet(folder).where(~F.coalesce(F.col("partner").isin(sites), F.lit(False)))
    if not others.isEmpty():
        raise ValueError(f"the delivery has rows of sites other than {sites}")
    current = spark.createDataFrame([(site, folder.rpartition("/")[2], time.time()) for site in sites], CURRENT_SCHEMA)
    current.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/current")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The table in ``root`` with each site's latest rows."""
    root = root.rstrip("/")
    if not exists(spark, f"{root}/current"):
        raise FileNotFoundError(f"no delivery in {root}")
    latest = (spark.read.schema(CURRENT_SCHEMA).parquet(f"{root}/current").groupBy("partner")
              .agg(F.max_by("folder", F.struct("taken_in", "folder")).alias("folder")).groupBy("folder").agg(F.collect_list("partner").alias("sites")))
    parts = [spark.read.parquet(f"{root}/{r['folder']}").where(F.col("partner").isin(r["sites"])) for r in latest.collect()]
    return reduce(DataFrame.unionByName, parts)


def _counted(rows: DataFrame, key: str, side: str) -> DataFrame:
    """(partner, key, digest, old, new): how often each distinct row occurs. NULL and empty text differ."""
    return rows.groupBy("partner", F.col(key).alias("key"), _digest(rows).alias("digest")).agg(
        *[(F.count(F.lit(1)) if side == s else F.lit(0).cast("long")).alias(s) for s in ("old", "new")])


def _digest(rows: DataFrame) -> Column:
    """A digest of all columns by name, with each value's length before it.

    It is never NULL, so that a join on it does not first filter by it, which would digest every row again.
    """
    text = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in sorted(rows.columns)]
    return F.coalesce(F.unhex(F.sha2(F.concat(*text), 256)), F.lit(b""))


def delivery_changes(old: DataFrame, new: DataFrame, key: str, path: str) -> DataFrame:
    """(partner, rows_old, rows_new, unchanged, changed, removed, added) between two deliveries of a table.

    Rows pair off with equal rows of the other delivery, each used once. Of the rows then left with one
    (partner, ``key``), as many as both sides have are changed; the others are removed or added. These
    rows are stored in ``path`` with ``change`` (changed from, changed to, removed, added) and
    ``copies``. Only digests are shuffled to find them; whole rows follow for those that differ.
    """
    spark = old.sparkSession
    rows = (_counted(old, key, "old").unionByName(_counted(new, key, "new")).groupBy("partner", "key", "digest")
            .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
            .withColumns({"same": F.least("old", "new"), "gone": F.greatest(F.col("old") - F.col("new"), F.lit(0)),
                          "come": F.greatest(F.col("new") - F.col("old"), F.lit(0))}))
    rows.write.parquet(f"{path}/counts")
    rows = spark.read.parquet(f"{path}/counts")
    keys = rows.groupBy("partner", "key").agg(*[F.sum(c).alias(c) for c in ("old", "new", "same", "gone", "come")]).withColumn(
        "changed", F.least("gone", "come"))

    # Within a key, the first rows by digest are the changed ones.
    before = Window.partitionBy("partner", "key").orderBy("digest").rowsBetween(Window.unboundedPreceding, -1)
    left = rows.where("gone + come > 0")
    total = left.groupBy("partner", "key").agg(F.least(F.sum("gone"), F.sum("come")).alias("changed"))
    marked = left.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("gone", "come")}).join(total, ["partner", "key"])
    sides = []
    for side, delivery, names in (("gone", old, ("changed from", "removed")), ("come", new, ("changed to", "added"))):
        changed = F.greatest(F.least(F.col(side), F.col("changed") - F.col(f"{side}_before")), F.lit(0))
        copies = F.array(*[F.struct(F.lit(n).alias("change"), c.alias("copies")) for n, c in zip(names, (changed, F.col(side) - changed))])
        marks = marked.where(F.col(side) > 0).select(F.col("digest").alias("__digest"), F.inline(copies)).where("copies > 0")
        whole = delivery.withColumn("__digest", _digest(delivery))
        distinct = whole.join(marks.select("__digest").distinct(), "__digest", "left_semi").dropDuplicates(["__digest"])
        sides.append(distinct.join(marks, "__digest").drop("__digest"))
    sides[0].unionByName(sides[1]).write.parquet(f"{path}/rows")
    return keys.groupBy("partner").agg(
        F.sum("old").alias("rows_old"), F.sum("new").alias("rows_new"), F.sum("same").alias("unchanged"), F.sum("changed").alias("changed"),
        F.sum(F.col("gone") - F.col("changed")).alias("removed"), F.sum(F.col("come") - F.col("changed")).alias("added"))
