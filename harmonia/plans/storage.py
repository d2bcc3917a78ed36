"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINISHED_SCHEMA = "folder string, finished double"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh folder, so that checkpoints and written
    tables work the same way; on a cluster the setting is required, since a folder on the
    driver's disk is not visible to the executors.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="harmonia-checkpoint-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder for one run of a job, inside the shared folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def new_run(root: str) -> str:
    """A new folder below ``root`` for one run's tables. Readers find it once :func:`finish_run` names it."""
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def finish_run(spark: SparkSession, root: str, folder: str) -> None:
    """Record that every table in ``folder`` is written and checked."""
    done = spark.createDataFrame([(folder.rpartition("/")[2], time.time())], FINISHED_SCHEMA)
    done.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/finished_runs")


def latest_run(spark: SparkSession, root: str) -> str:
    """The folder of the last run below ``root`` that finished; runs that failed are never read."""
    root = root.rstrip("/")
    if not exists(spark, f"{root}/finished_runs"):
        raise FileNotFoundError(f"no finished run in {root}")
    runs = spark.read.schema(FINISHED_SCHEMA).parquet(f"{root}/finished_runs")
    return f"{root}/{runs.agg(F.max_by('folder', 'finished')).first()[0]}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite a columnar table. Spark's commit protocol leaves either the whole table or none.

    A partitioned write of no rows leaves no files to read a schema from, so an empty table is
    rewritten as one schema-only file: readers then see an empty table with all its columns.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by and not _has_partitions(df.sparkSession, path, partition_by[0]):
        df.limit(0).write.mode("overwrite").parquet(path)


def side_by_side(spark: SparkSession, step: Callable, items: Iterable, at_once: int = 4) -> list:
    """What ``step`` returns for each item, in order. A few run at a time, so that cores which have no
    more tasks of one table go on with the next. A failure is raised, and steps that have not begun are left out.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        running = [pool.submit(inheritable_thread_target(spark)(step), item) for item in items]
        for done in as_completed(running):
            done.result()
        return [r.result() for r in running]
    finally:
        pool.shutdown(cancel_futures=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step to a new folder of the shared folder and read it back: what follows, and lost
    executors, start from the files."""
    path = run_dir(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(st.isDirectory() and st.getPath().getName().startswith(f"{column}=") for st in fs.listStatus(p))


def remove_file(spark: SparkSession, path: str) -> None:
    """Remove one file that the calling job has just written."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, False)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its URI names (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files or folders, other than hidden ones, that a path pattern names; itself if it names none."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [str(st.getPath()) for st in found or () if st.getPath().getName()[:1] not in "_."] or [pattern]


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, or of the first file in a folder; empty if there is none."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [st.getPath() for st in fs.listStatus(p) if st.isFile() and st.getPath().getName()[:1] not in "_."]
    if not files:
        return ""
    stream = fs.open(files[0])
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()
