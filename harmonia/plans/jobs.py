"""Batch jobs: land extracts, build and store crosswalks and maps, convert, publish.

Each job reads what the previous one stored and raises on the first failure. Crosswalks and
converted tables go to a new folder for each run, and later steps read the last run that
finished, so they never meet the tables of a failed one. Old runs are left for their owner to delete.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.operators.crosswalks import new_ids
from harmonia.operators.routing import ROUTERS
from harmonia.plans.context import CONCEPT_MAPS, CROSSWALKS, OPTIONAL_CROSSWALKS, Conversion
from harmonia.plans.storage import exists, finish_run, latest_run, new_run, side_by_side, write_table
from harmonia.registry import DEFAULT_PARTNERS
from harmonia.schemas import EMPTY_TABLES, SOURCE_COLUMNS, TARGETS, VOCABULARY_SCHEMAS
from harmonia.sources.delimited import read_delimited, read_typed
from harmonia.sources.jdbc import jdbc_publish
from harmonia.sources.tables import read_table

# Crosswalks whose ids carry a source offset and so must not collide with one another.
OFFSET_CROSSWALKS = ("ids_location", "ids_address", "ids_diagnosis", "ids_procedures", "ids_lab_result",
                     "ids_lab_procedure", "ids_specimen", "ids_vital", "ids_prescribing", "ids_death_cause",
                     "ids_med_admin", "ids_dispensing", "ids_immunization", "ids_condition", "ids_obs_clin",
                     "ids_obs_gen", "ids_enrollment", "ids_pro_cm")
ID_COLUMN = {"ids_person": "person_id", "ids_provider": "provider_id", "ids_care_site": "care_site_id",
             "ids_visit": "visit_occurrence_id", "ids_location": "location_id", "ids_address": "address_id",
             "ids_specimen": "specimen_id"}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_columns(table: str) -> list[str]:
    cols = SOURCE_COLUMNS[table]
    required = [cols[0]]
    if "PATID" in cols and cols[0] != "PATID":
        required.append("PATID")
    return required


def land_source_extracts(spark: SparkSession, extract_root: str, out_root: str,
                         tables: Iterable[str], multi_line: bool = True) -> DataFrame:
    """Read headed TSV extracts laid out as ``extract_root/<table>/<partner>/<files>`` and store
    each table as Parquet partitioned by partner. Returns (table_name, partner, rows) of what
    was stored."""
    def land(table: str) -> DataFrame:
        columns = [c for c in SOURCE_COLUMNS[table] if c != "partner"]
        df = read_delimited(spark, f"{extract_root}/{table}/*", columns, multi_line, _key_columns(table), "partner")
        df = df.withColumn("partner", F.expr("if(startswith(partner, 'partner='), substring(partner, 9), partner)"))
        write_table(df, f"{out_root}/{table}", ("partner",))
        stored = spark.read.parquet(f"{out_root}/{table}")
        return stored.groupBy("partner").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "partner", "rows")

    return _union(side_by_side(spark, land, tables))


def land_vocabulary(spark: SparkSession, export_root: str, out_root: str,
                    tables: Iterable[str] = ("concept", "concept_relationship")) -> DataFrame:
    """Read headed TSV vocabulary exports with their declared types and store them.

    Returns (table_name, rows, nulls), where nulls counts rows with a NULL id or date."""
    stats = []
    for table in tables:
        schema = VOCABULARY_SCHEMAS[table]
        df = read_typed(spark, f"{export_root}/{table}", schema, multi_line=True)
        write_table(df, f"{out_root}/{table}")
        stored = spark.read.parquet(f"{out_root}/{table}")
        typed = [f.name for f in schema.fields if f.dataType.typeName() != "string"]
        any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in typed])
        stats.append(stored.agg(F.count(F.lit(1)).alias("rows"), F.sum(any_null).cast("long").alias("nulls"))
                     .select(F.lit(table).alias("table_name"), "rows", "nulls"))
    return _union(stats)


class DuplicateIdError(RuntimeError):
    pass


def check_unique_ids(crosswalks: Mapping[str, DataFrame]) -> None:
    """Fail when an id repeats within a crosswalk or across the offset-carrying ones."""
    parts = []
    for name, df in crosswalks.items():
        group = "offset" if name in OFFSET_CROSSWALKS else name
        parts.append(df.select(F.lit(group).alias("group"), F.col(ID_COLUMN.get(name, "omop_id")).alias("id")))
    dupes = _union(parts).groupBy("group", "id").count().where(F.col("count") > 1)
    found = dupes.limit(1).collect()
    if found:
        raise DuplicateIdError(f"id {found[0]['id']} repeats in {found[0]['group']}")


def store_crosswalks(conv: Conversion, names: Iterable[str], folder: str) -> dict[str, DataFrame]:
    """Write each named crosswalk to ``folder`` and read it back; fail if an id repeats."""
    for name in names:
        write_table(conv.crosswalk(name), f"{folder}/{name}", ("partner",))
    stored = {name: conv.spark.read.parquet(f"{folder}/{name}") for name in names}
    check_unique_ids(stored)
    return stored


def route_sources(conv: Conversion, sources: Iterable[str], out_root: str) -> DataFrame:
    """Stage the events of ``sources``, route them once, and store each domain's rows as its clinical table.

    The tables go to a new run folder of ``out_root``, so a rerun adds no row twice. Returns the routed events.
    """
    spark, folder = conv.spark, new_run(out_root)
    write_table(_union([getattr(conv, f"events_{s}") for s in sources]), f"{folder}/_common_events")
    staged = Conversion(spark, conv.sources, conv.run_ts, conv.partners,
                        {**conv.stored, "common_events": spark.read.parquet(f"{folder}/_common_events")})
    write_table(staged.routed_events, f"{folder}/_routed_events", ("domain",))
    routed = spark.read.parquet(f"{folder}/_routed_events")
    for name, router in ROUTERS.items():
        write_table(router(routed), f"{folder}/{name}", ("partner",))
    finish_run(spark, out_root, folder)
    return routed


def build_crosswalks(conv: Conversion, out_root: str) -> DataFrame:
    """Build, store and check every id crosswalk and concept map, in a new run folder of ``out_root``.

    Returns (crosswalk, partner, n_ids) read back from the stored crosswalks."""
    spark, folder = conv.spark, new_run(out_root)
    crosswalks = conv.delivered_crosswalks()
    stored = store_crosswalks(conv, crosswalks, folder)
    write_table(conv.patient_location, f"{folder}/patient_location", ("partner",))
    write_table(conv.address_locations, f"{folder}/address_locations", ("partner",))
    for name in CONCEPT_MAPS:
        write_table(conv.concept_map(name), f"{folder}/{name}")
    write_table(conv.routing_map, f"{folder}/routing_map")
    finish_run(spark, out_root, folder)
    return _union([df.groupBy("partner").agg(F.count(F.lit(1)).alias("n_ids"))
                   .select(F.lit(name).alias("crosswalk"), "partner", "n_ids") for name, df in stored.items()])


def upsert_crosswalk(spark: SparkSession, path: str, delivery: DataFrame, key: str, id_col: str,
                     partners: Mapping[str, int] = DEFAULT_PARTNERS, offset: int | None = None) -> DataFrame:
    """Add a delivery's new keys to the crosswalk stored in ``path``, and return all of it.

    Only new rows are appended: issued ids are neither rewritten nor changed, and a repeated
    delivery adds nothing."""
    issued = spark.read.parquet(path)
    new_ids(issued, delivery, key, id_col, partners, offset).write.mode("append").partitionBy("partner").parquet(path)
    return spark.read.parquet(path).select("partner", key, id_col)


def stored_mappings(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Crosswalks and maps of the last finished :func:`build_crosswalks` in ``root``, optional
    crosswalks when they were built."""
    root = latest_run(spark, root)
    names = CROSSWALKS + ("patient_location", "address_locations", "routing_map") + CONCEPT_MAPS
    out = {name: spark.read.parquet(f"{root}/{name}") for name in names}
    for name in OPTIONAL_CROSSWALKS:
        if exists(spark, f"{root}/{name}"):
            out[name] = spark.read.parquet(f"{root}/{name}")
    return out


def convert_all(conv: Conversion, out_root: str) -> DataFrame:
    """Stage events, route them once, and write every target, supplementary and empty table.

    Routed events are written once partitioned by domain, so the four clinical tables are
    read back by partition pruning instead of routing every event four times. The tables go to
    a new run folder, which ``latest_run(spark, out_root)`` names once all are written. Returns
    (target_table, partner, rows) of the tables written.
    """
    spark, folder = conv.spark, new_run(out_root)
    write_table(conv.routed_events, f"{folder}/_routed_events", ("domain",))
    routed = spark.read.parquet(f"{folder}/_routed_events")
    stored_conv = Conversion(spark, conv.sources, conv.run_ts, conv.partners,
                             {**conv.stored, "routed_events": routed})
    counts = []
    for name in stored_conv.delivered_targets() + stored_conv.delivered_supplementary():
        write_table(stored_conv.target(name), f"{folder}/{name}", ("partner",))
        stored = spark.read.parquet(f"{folder}/{name}")
        counts.append(stored.groupBy("partner").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("target_table"), "partner", "rows"))
    for name in EMPTY_TABLES:
        write_table(stored_conv.target(name), f"{folder}/{name}")
    finish_run(spark, out_root, folder)
    return _union(counts)


def publish_tables(spark: SparkSession, root: str, names: Iterable[str], url: str,
                   properties: Mapping[str, str] | None = None, text_columns: bool = True) -> None:
    """Overwrite one database table per table of the last finished conversion in ``root``, with the
    model's column types."""
    root = latest_run(spark, root)
    for name in names:
        df = spark.read.parquet(f"{root}/{name}")
        spec = TARGETS.get(name)
        jdbc_publish(df, url, name, spec, properties, text_columns=text_columns)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)
