"""Helpers for jobs on very large tables: stored steps, group minima and gapless numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from harmonia.plans.storage import run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step to the cluster's shared folder and read it back: later steps and lost
    executors start from the files, not from the beginning."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_extremes(df: DataFrame, key: str, value: str, *more: Column, salts: int = 4) -> DataFrame:
    """The rows whose ``key`` has several values, each with the ``least`` and ``most`` of them.

    ``more`` are further aggregates of the key. All are combined before shuffling.
    """
    ends = df.groupBy(key).agg(F.min(value).alias("least"), F.max(value).alias("most"), *more).where("least < most")
    return join_few(df, ends, key, value, salts)


def join_few(df: DataFrame, few: DataFrame, key: str, value: str, salts: int = 4) -> DataFrame:
    """Join ``few``, which has at most one row for each ``key``, to the rows of ``df``.

    Each key is dealt over ``salts`` partitions by ``value``, and both sides are shuffled afresh, so
    Spark can split a hot key further.
    """
    copies = few.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(value), F.lit(salts)).cast("int"))
    return salted.join(copies, [key, "__salt"]).drop("__salt")


def with_positions(df: DataFrame, group: list[str], part: Column, order: list[Column], name: str) -> DataFrame:
    """Number each group's rows 0, 1, 2 and so on by (``part``, ``order``), without gaps.

    Only the rows of one (group, part) meet in a task: each part starts where the counts of the
    earlier parts end. ``df`` is read twice, so pass a stored table of few columns.
    """
    parted = df.withColumn("__part", part)
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parted.groupBy(*group, "__part").agg(F.count(F.lit(1)).alias("__n"))
              .select(*group, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    within = F.row_number().over(Window.partitionBy(*group, "__part").orderBy(*order))
    return (parted.withColumn("__row", within).join(starts, [*group, "__part"])
            .withColumn(name, F.col("__start") + F.col("__row") - 1).drop("__part", "__start", "__row"))
