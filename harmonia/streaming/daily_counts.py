"""Daily counts of lab results and positive findings, kept current while results arrive.

Each micro-batch stores the counts of its own rows in a ``batch_id=N`` folder, with overwrite. Counts
add up, so the current table is their sum, a result counts for its day however late it arrives, and
no state has to be kept between batches. Spark replays a stopped micro-batch with the same id and
files, so its counts replace themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harmonia.functions.dates import parse_date
from harmonia.streaming.lab_stream import LAB_SCHEMA

KEYS = ("partner", "LAB_LOINC", "result_day")
COUNTS_SCHEMA = "partner string, LAB_LOINC string, result_day date, results long, positives long"


def daily_counts(results: DataFrame) -> DataFrame:
    """(partner, LAB_LOINC, result_day, results, positives); results without a usable date share a NULL day."""
    return results.groupBy("partner", "LAB_LOINC", parse_date("RESULT_DATE").alias("result_day")).agg(
        F.count(F.lit(1)).alias("results"), F.count_if(F.upper("RESULT_QUAL") == "POSITIVE").alias("positives"))


def start_daily_counts(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start counting Parquet files of lab results as they arrive in ``input_dir``; returns the running query."""
    source = spark.readStream.schema(LAB_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(input_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        daily_counts(batch).write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counts over all results that have arrived."""
    return (spark.read.schema(COUNTS_SCHEMA).parquet(output_dir).groupBy(*KEYS)
            .agg(F.sum("results").alias("results"), F.sum("positives").alias("positives")))
