"""Headed tab-separated extracts: every column read as text by header name, never inferred.

Quoting is on for both reading and writing (``"`` quote and escape), so tabs, quotes and
line breaks inside a field survive a round trip. ``multi_line`` must be set to read fields
holding line breaks; such files cannot be split, so it is off by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.plans.storage import first_line, matching_paths, remove_file

CSV_OPTIONS = {"sep": "\t", "header": "true", "quote": '"', "escape": '"', "inferSchema": "false", "mode": "FAILFAST",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A field with nothing in it is NULL, and "" is empty text. The marker only tells the two apart while parsing.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0001", "emptyValue": "", "enforceSchema": "false"}
WRITE_OPTIONS = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""'}


def read_delimited(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None,
                   multi_line: bool = False, required: Sequence[str] = (), folder_column: str | None = None) -> DataFrame:
    """Read headed TSV files as all-text columns, selected by header name.

    ``columns`` lists the columns wanted (absent ones become NULL text); ``required`` ones
    must be present in every header or the read fails. Folders may differ in column order: those
    with one header are read together. Files of one folder must share theirs, or the read fails.
    ``folder_column`` adds the name of each row's folder.
    """
    groups: dict[str, list[str]] = {}
    for pattern in [paths] if isinstance(paths, str) else paths:
        for folder in matching_paths(spark, pattern):
            groups.setdefault(first_line(spark, folder), []).append(folder)
    parts = []
    for folders in groups.values():
        df = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(folders)
        missing = [c for c in required if c not in df.columns]
        if missing:
            raise ValueError(f"missing required columns {missing} in {folders}")
        text = [(F.col(f"`{c}`").cast("string") if c in df.columns else F.lit(None).cast("string")).alias(c)
                for c in columns or df.columns]
        # Cut at its slashes, since searching every row's path for a pattern takes about as long as parsing the row.
        name = F.substring_index(F.substring_index(F.col("_metadata.file_path"), "/", -2), "/", 1)
        folder = [name.alias(folder_column)] if folder_column else []
        parts.append(df.select(*folder, *text))
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)


def read_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
               multi_line: bool = False) -> DataFrame:
    """Read headed TSV files and cast each column to its declared type; misfits become NULL."""
    text = read_delimited(spark, paths, [f.name for f in schema.fields], multi_line)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_delimited(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    max_records_per_file: int | None = None) -> None:
    """Overwrite ``path`` with headed TSV files (one header per file)."""
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def chunk_sizes(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, rows) of every headed TSV file in a folder, counted by reading it back."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select(
        F.regexp_extract("path", "[^/]+$", 0).alias("file_name"))
    back = spark.read.options(**READ_OPTIONS).option("multiLine", "true").csv(path)
    counts = back.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
    return files.join(counts, "file_name", "left").select("file_name", F.coalesce("rows", F.lit(0)).alias("rows"))


def write_chunked(df: DataFrame, path: str, max_rows: int, partition_by: Sequence[str] = ()) -> None:
    """Write headed TSV files of 1 to ``max_rows`` data rows each, for downstream loaders.

    An empty table gives one file with only the header.
    """
    if max_rows <= 0:
        raise ValueError("max_rows must be positive")
    write_delimited(df, path, partition_by, max_records_per_file=max_rows)
    # Spark writes a file for the first partition even if that has no rows.
    spark, files = df.sparkSession, matching_paths(df.sparkSession, f"{path}/part-*")
    for first in [f for f in files if "/part-00000-" in f] if len(files) > 1 else []:
        if spark.read.options(**READ_OPTIONS).option("multiLine", "true").csv(first).isEmpty():
            remove_file(spark, first)
