"""Single rules with expected rows (all rows are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from harmonia import catalog
from harmonia.functions.dates import normalize_datetime, split_timestamp, standardize_mixed_date
from harmonia.operators import entities, events
from harmonia.operators import crosswalks as K
from harmonia.plans import jobs
from harmonia.plans.storage import latest_run
from harmonia.registry import DEFAULT_PARTNERS
from harmonia.sources.delimited import chunk_sizes, write_chunked
from tests.test_conversion import table

RUN_TS = dt.datetime(2024, 1, 1)


def text(spark, *values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i")


def test_timestamps_with_anything_after_them_are_not_split(spark):
    parts = split_timestamp("v")
    rows = text(spark, "2021-1-05 07:08:09", "2021-01-05 07:08:09\n", "2021-1-5 10:00:00\n", "2021-01-05", None).select(parts["date"], parts["time"]).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2021, 1, 5), "07:08:09")] + [(None, None)] * 4
    late = text(spark, "7:05", "7:05\n").select(normalize_datetime(F.lit("2021-01-05"), "v")).collect()
    assert [r[0].hour for r in late] == [7, 0]


def test_mixed_dates_have_one_or_two_digits(spark):
    rows = text(spark, " 2021-5-1 ", "2021/05/1", "5/01/2021", "2021-05-01 9:10:11", "2021-005-01", "21-5-1", "2021-02-30", "2021-5-1\n", "null", None)
    assert [r[0] for r in rows.select(standardize_mixed_date("v")).collect()] == [dt.date(2021, 5, 1)] * 4 + [None] * 6


def test_chunked_files_all_hold_rows(spark, tmp_path):
    rows = spark.range(0, 40, 1, 4).where("id >= 35").select(F.col("id").cast("string").alias("PATID"))  # only the last part has rows
    write_chunked(rows, str(tmp_path / "chunks"), 2)
    assert sorted(r["rows"] for r in chunk_sizes(spark, str(tmp_path / "chunks")).collect()) == [1, 2, 2]


def test_site_description_names_the_model(spark):
    harvest = spark.createDataFrame([("ARB", "D1", "Site", "2023-1-2"), ("BLM", "D2", None, "soon")],
                                    "partner string, DATAMARTID string, DATAMART_NAME string, REFRESH_ENCOUNTER_DATE string")
    vocabulary = spark.createDataFrame([("None", "v5"), ("LOINC", "v6")], "vocabulary_id string, vocabulary_version string")
    rows = entities.cdm_source(harvest, vocabulary, RUN_TS).collect()
    assert {(r["partner"], r["cdm_source_name"], r["source_release_date"], r["vocabulary_version"], r["cdm_etl_reference"]) for r in rows} == {
        ("ARB", "Site", dt.date(2023, 1, 2), "v5", "https://ohdsi.github.io/CommonDataModel/cdm54"),
        ("BLM", None, None, "v5", "https://ohdsi.github.io/CommonDataModel/cdm54")}


def test_observations_keep_no_value_text(spark):
    none = lambda key, name: spark.createDataFrame([], f"partner string, {key} string, {name} long")
    person = K.ids_person(table(spark, "demographic", [{"PATID": "P", "partner": "ARB"}]), DEFAULT_PARTNERS)
    for prefix, key, stage, mint in (("OBSCLIN_", "OBSCLINID", events.events_obs_clin, K.ids_obs_clin),
                                     ("OBSGEN_", "OBSGENID", events.events_obs_gen, K.ids_obs_gen)):
        values = {key: "O1", "partner": "ARB", "SOURCE": "ARB", "PATID": "P", "ENCOUNTERID": None, f"{prefix}PROVIDERID": None, f"{prefix}TYPE": "OT",
                  f"{prefix}CODE": "718-7", f"{prefix}START_DATE": "2020-1-2", f"{prefix}STOP_DATE": None, f"{prefix}START_TIME": "7:05",
                  f"{prefix}STOP_TIME": None, f"{prefix}SOURCE": "CL", f"{prefix}RESULT_NUM": "12.5", f"{prefix}RESULT_TEXT": "high",
                  f"{prefix}RESULT_QUAL": None, f"{prefix}RESULT_UNIT": None, f"{prefix}RESULT_MODIFIER": None}
        rows = spark.createDataFrame([tuple(values.values())], ", ".join(f"{c} string" for c in values))
        r = stage(rows, person, mint(rows, DEFAULT_PARTNERS), none("ENCOUNTERID", "visit_occurrence_id"), none("PROVIDERID", "provider_id"), RUN_TS).first()
        assert (r["value_source_value"], r["value_as_number"], r["value_as_string"], r["pcornet_code_type"]) == (None, 12.5, "high", "NI")
        assert (r["event_start_datetime"], r["event_end_date"], r["event_end_time"]) == (dt.datetime(2020, 1, 2, 7, 5), dt.date(1900, 1, 1), "00:00:00")


def test_routed_sources_are_stored_per_domain(spark, sf0001, tmp_path):
    conv, root = catalog.full_conversion(spark, sf0001), str(tmp_path)
    for _ in range(2):  # a rerun has its own folder
        routed = jobs.route_sources(conv, ("condition", "obs_clin"), root)
    folder, counts = latest_run(spark, root), {r["domain"]: r["count"] for r in routed.groupBy("domain").count().collect()}
    for name, domain in (("condition_occurrence", "Condition"), ("measurement", "Measurement"), ("observation", "Observation"),
                         ("procedure_occurrence", "Procedure")):
        stored = spark.read.parquet(f"{folder}/{name}")
        assert stored.count() == counts.get(domain, 0) and f"{name.removesuffix('_occurrence')}_concept_id" in stored.columns
