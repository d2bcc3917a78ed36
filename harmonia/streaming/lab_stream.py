"""Convert lab results arriving as files into measurement rows, continuously.

The stream reads new Parquet files of ``lab_result_cm`` rows as they land. Each micro-batch
first gives ids to the results it has not seen before and stores them, then is staged and
routed like the batch conversion, against stored patients, visits and concept maps. Ids and
rows go to a ``batch_id=N`` folder each, with overwrite. Spark replays a failed micro-batch
with the same id and the same files, so a replay replaces its own output with the same ids:
restarts neither lose nor repeat rows. Progress lives in the checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.operators import events as C
from harmonia.operators import routing as R
from harmonia.operators.crosswalks import FACT_KEYS, OFFSETS, new_ids
from harmonia.plans.storage import exists
from harmonia.registry import DEFAULT_PARTNERS
from harmonia.schemas import SOURCE_COLUMNS

LAB_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS["lab_result_cm"]])
ISSUED_SCHEMA = "partner string, LAB_RESULT_CM_ID string, omop_id long, batch_id long"


def measurement_from_lab_batch(batch: DataFrame, mappings: Mapping[str, DataFrame],
                               run_ts: _dt.datetime) -> DataFrame:
    """Measurement rows of one batch of lab results, from stored crosswalks and maps."""
    person, visit = mappings["ids_person"], mappings["ids_visit"]
    events = R.union_events([
        C.events_lab_result(batch, person, mappings["ids_lab_result"], visit, run_ts),
        C.events_lab_procedure(batch, person, mappings["ids_lab_procedure"], visit, run_ts),
    ])
    routed = R.route_events(events, mappings["routing_map"].where(F.col("domain") == "Measurement"))
    return R.measurement(routed)


def issue_ids(batch: DataFrame, batch_id: int, name: str, ids_dir: str, partners: Mapping[str, int],
              earlier: DataFrame | None = None) -> DataFrame:
    """Lab crosswalk ``name`` for every key seen so far; ids of the batch's new keys are stored first.

    Only ids of earlier batches, and of the crosswalk ``earlier`` if given, count as issued, so a
    replayed batch gives its keys the same ids again.
    """
    spark, path = batch.sparkSession, f"{ids_dir.rstrip('/')}/{name}"
    key, source = FACT_KEYS[name]

    def issued(before: int) -> DataFrame:
        rows = (spark.read.schema(ISSUED_SCHEMA).parquet(path) if exists(spark, path)
                else spark.createDataFrame([], ISSUED_SCHEMA))
        rows = rows.where(F.col("batch_id") < before).select("partner", key, "omop_id")
        return rows if earlier is None else rows.unionByName(earlier.select(rows.columns))

    new = new_ids(issued(batch_id), batch, key, "omop_id", partners, OFFSETS[source])
    new.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return issued(batch_id + 1)


def start_lab_stream(spark: SparkSession, input_dir: str, output_dir: str, ids_dir: str, checkpoint_dir: str,
                     mappings: Mapping[str, DataFrame], run_ts: _dt.datetime,
                     partners: Mapping[str, int] = DEFAULT_PARTNERS,
                     max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the stream; returns the running query (``awaitTermination`` to wait for it).

    ``mappings`` holds ``ids_person``, ``ids_visit`` and ``routing_map``, and, if earlier lab
    results have ids already, ``ids_lab_result`` and ``ids_lab_procedure``.
    """
    source = (spark.readStream.schema(LAB_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(input_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = {"ids_lab_result": batch, "ids_lab_procedure": batch.where(F.col("LAB_PX").isNotNull())}
        ids = {name: issue_ids(rows, batch_id, name, ids_dir, partners, mappings.get(name))
               for name, rows in keyed.items()}
        out = measurement_from_lab_batch(batch, {**mappings, **ids}, run_ts)
        out.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).drop("batch_id")
