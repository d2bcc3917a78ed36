"""Round trips through files, plan shape, and jobs for sources missing from the given tables."""

import datetime as dt
import glob
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from harmonia import catalog
from harmonia.operators import drugs as D
from harmonia.operators import entities as E
from harmonia.operators import crosswalks as K
from harmonia.plans import jobs
from harmonia.plans.context import Conversion
from harmonia.plans.storage import side_by_side
from harmonia.registry import DEFAULT_PARTNERS
from harmonia.schemas import EMPTY_TABLES, TARGETS, empty_table, struct_of
from harmonia.sources.delimited import chunk_sizes, read_delimited, write_chunked, write_delimited
from harmonia.sources.jdbc import partner_predicates
from tests.test_conversion import table

RUN_TS = dt.datetime(2024, 1, 1)


def scratch():
    return tempfile.mkdtemp(prefix="harmonia-test-")


def test_tsv_round_trip_keeps_tabs_quotes_newlines_and_zeros(spark):
    # Made-up text with the characters that break naive extract files.
    rows = [("0001", 'say "hi"\tthere', "line one\nline two"), ("1", None, ""), ("01", "é ü ß", "x")]
    df = spark.createDataFrame(rows, "PATID string, RAW_A string, RAW_B string")
    path = os.path.join(scratch(), "t")
    write_delimited(df, path)
    back = read_delimited(spark, path, ["PATID", "RAW_A", "RAW_B"], multi_line=True)
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(rows)


def test_sites_with_different_column_orders_keep_their_columns(spark):
    # Made-up patients with padded, empty and missing text.
    root = scratch()
    first = [(" 01", "", "F"), ("2 ", None, "M")]
    write_delimited(spark.createDataFrame(first, "PATID string, RAW_SEX string, SEX string"), f"{root}/A")
    write_delimited(spark.createDataFrame([("UN", "03", "x")], "SEX string, PATID string, RAW_SEX string"), f"{root}/B")
    back = read_delimited(spark, f"{root}/*", ["PATID", "RAW_SEX", "SEX"])
    assert {tuple(r) for r in back.collect()} == {*first, ("03", "x", "UN")}


def test_landing_searches_no_row_for_its_site_by_pattern(spark):
    # Made-up patients; the site's name comes from the folder, with or without a column name before it.
    root, out = scratch(), scratch()
    for folder in ("partner=ARB", "BLM"):
        write_delimited(spark.createDataFrame([("1",), ("2",)], "PATID string"), f"{root}/demographic/{folder}")
    counts = jobs.land_source_extracts(spark, root, out, ["demographic"])
    assert sorted(tuple(r) for r in counts.collect()) == [("demographic", "ARB", 2), ("demographic", "BLM", 2)]
    assert "regexp" not in _plan(read_delimited(spark, f"{root}/demographic/*", ["PATID"], folder_column="partner"))


def test_steps_run_side_by_side_and_stop_at_a_failure(spark):
    both = threading.Barrier(2, timeout=60)

    def step(i):
        both.wait()
        return spark.range(i).count()

    assert side_by_side(spark, step, [3, 5], at_once=2) == [3, 5]
    begun = []

    def failing(i):
        begun.append(i)
        raise ValueError(i)

    with pytest.raises(ValueError):
        side_by_side(spark, failing, [1], at_once=1)
    assert begun == [1]


def test_chunk_sizes_of_an_empty_table(spark):
    path = os.path.join(scratch(), "none")
    write_chunked(spark.createDataFrame([], "PATID string"), path, 10)
    assert [r["rows"] for r in chunk_sizes(spark, path).collect()] == [0]


def test_partner_predicates_cover_every_row_once(spark):
    df = spark.createDataFrame([("ARB",), ("arb",), (None,), ("XYZ",), ("BLM",)], "SOURCE string")
    assert [df.where(p).count() for p in partner_predicates(["ARB", "BLM"])] == [2, 1, 2]


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([("1",)], "OTHER string")
    path = os.path.join(scratch(), "t")
    write_delimited(df, path)
    with pytest.raises(ValueError):
        read_delimited(spark, path, ["PATID"], required=["PATID"])


def test_chunked_files_hold_at_most_n_rows(spark):
    df = spark.range(25).select(F.col("id").cast("string").alias("PATID")).coalesce(1)
    path = os.path.join(scratch(), "chunks")
    write_chunked(df, path, 10)
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    counts = [sum(1 for _ in open(f)) - 1 for f in files]
    assert sorted(counts) == [5, 10, 10]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["condition_occurrence", "events_vital", "care_site", "ids_vital"])
def test_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def one_id(spark, *keys):
    """A stored crosswalk with one made-up row."""
    return spark.createDataFrame([("ARB", *keys, 1)], ", ".join(["partner string", *(f"{k} string" for k in keys), "omop_id long"]))


def scans(df, column):
    """How many file scans of the physical plan read ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("FileScan" in line and f"{column}#" in line for line in plan.splitlines())


def test_vital_table_is_scanned_once_for_all_measures(spark, sf0001):
    conv = catalog.conversion(spark, sf0001)
    stored = Conversion(spark, conv.sources, conv.run_ts, stored={"ids_vital": one_id(spark, "VITALID", "data_type")})
    assert scans(stored.events_vital, "MEASURE_DATE") == 1
    assert "Generate" in _plan(catalog.ids_vital(spark, sf0001))


def test_lab_table_is_scanned_once_for_both_of_its_events(spark, sf0001):
    conv = catalog.conversion(spark, sf0001)
    ids = one_id(spark, "LAB_RESULT_CM_ID")
    stored = Conversion(spark, conv.sources, conv.run_ts, stored={"ids_lab_result": ids, "ids_lab_procedure": ids})
    assert scans(stored.all_events, "RESULT_QUAL") == 1
    assert scans(conv.routed_table("measurement"), "RESULT_QUAL") == 1


def test_empty_tables_have_full_schemas(spark):
    for name in EMPTY_TABLES:
        df = empty_table(spark, name)
        assert df.count() == 0 and df.schema == struct_of(TARGETS[name])


def test_other_drug_sources(spark):
    person = K.ids_person(table(spark, "demographic", [{"PATID": "P", "partner": "ARB"}]), DEFAULT_PARTNERS)
    empty_visit = spark.createDataFrame([], "partner string, ENCOUNTERID string, visit_occurrence_id bigint")
    empty_prov = spark.createDataFrame([], "partner string, PROVIDERID string, provider_id bigint")
    src = spark.createDataFrame([("C1", "RX", 5), ("V1", "CX", 6), ("N1", "ND", 7)],
                                "concept_code string, code_type string, source_concept_id int")
    std = spark.createDataFrame([("C1", "RX", 50, None)], "concept_code string, code_type string, concept_id int, "
                                                           "invalid_reason string")
    med = table(spark, "med_admin", [{"MEDADMINID": "M", "partner": "ARB", "PATID": "P", "MEDADMIN_CODE": "C1",
                                      "MEDADMIN_TYPE": "RX", "MEDADMIN_DOSE_ADMIN": "2.5",
                                      "MEDADMIN_START_DATE": "2020-01-05", "MEDADMIN_START_TIME": "08:00"}])
    m = D.drug_from_med_admin(med, person, K.ids_med_admin(med, DEFAULT_PARTNERS), empty_visit, empty_prov,
                              src, std, RUN_TS).collect()
    assert [(r.drug_concept_id, r.days_supply, r.drug_type_concept_id) for r in m] == [(50, 2.5, 32830)]
    assert m[0].drug_exposure_start_datetime == dt.datetime(2020, 1, 5, 8, 0)
    vx = table(spark, "immunization", [{"IMMUNIZATIONID": "I", "partner": "ARB", "PATID": "P", "VX_CODE": "V1",
                                        "VX_CODE_TYPE": "CX", "VX_SOURCE": "OD", "VX_LOT_NUM": "L9"}])
    i = D.drug_from_immunization(vx, person, K.ids_immunization(vx, DEFAULT_PARTNERS), empty_visit, empty_prov,
                                 src, std, RUN_TS).collect()
    assert [(r.drug_source_concept_id, r.drug_type_concept_id, r.lot_number) for r in i] == [(6, 32818, "L9")]
    dsp = table(spark, "dispensing", [{"DISPENSINGID": "X", "partner": "ARB", "PATID": "P", "NDC": "N1",
                                       "DISPENSE_DATE": "2020-02-01", "DISPENSE_SUP": "30"}])
    d = D.drug_from_dispensing(dsp, person, K.ids_dispensing(dsp, DEFAULT_PARTNERS), src, std, RUN_TS).collect()
    assert [(r.days_supply, r.drug_exposure_end_date) for r in d] == [(30.0, dt.date(2020, 2, 1))]


def test_death_and_observation_period(spark):
    demographic = table(spark, "demographic", [{"PATID": "P", "partner": "ARB"}])
    person = K.ids_person(demographic, DEFAULT_PARTNERS)
    death = table(spark, "death", [{"PATID": "P", "partner": "ARB", "DEATH_DATE": "2021-03-04", "SOURCE": "ARB"}])
    causes = table(spark, "death_cause", [
        {"PATID": "P", "partner": "ARB", "DEATH_CAUSE": "A00", "DEATH_CAUSE_SOURCE": "L"},
        {"PATID": "P", "partner": "ARB", "DEATH_CAUSE": "B00", "DEATH_CAUSE_SOURCE": None}])
    cond_src = spark.createDataFrame([("A00", "10", 1, None)],
                                     "concept_code string, code_type string, source_concept_id int, invalid_reason string")
    cond_std = spark.createDataFrame([("A00", "10", None, 9)],
                                     "concept_code string, code_type string, invalid_reason string, concept_id int")
    rows = sorted(E.death(death, causes, person, cond_src, cond_std, RUN_TS).collect(),
                  key=lambda r: r.cause_source_value)
    assert [(r.cause_source_value, r.cause_concept_id, r.death_type_concept_id) for r in rows] == [
        ("A00", 9, 32817), ("B00", None, 0)]
    enr = table(spark, "enrollment", [{"PATID": "P", "partner": "ARB", "ENR_START_DATE": "2020-01-01",
                                       "ENR_END_DATE": None, "ENR_BASIS": "I", "SOURCE": "ARB"}])
    op = E.observation_period(enr, person, K.ids_enrollment(enr, DEFAULT_PARTNERS), RUN_TS).collect()
    assert [(r.observation_period_end_date, r.period_type_concept_id) for r in op] == [(dt.date(1900, 1, 1), 32813)]
    assert (op[0].observation_period_id // 100) % 100 == 16


def test_observation_periods_send_no_crosswalk_to_every_task(spark):
    enr = table(spark, "enrollment", [{"PATID": "A", "partner": "ARB", "ENR_START_DATE": "2020-01-01", "ENR_BASIS": "I"}])
    person = K.ids_person(table(spark, "demographic", [{"PATID": "A", "partner": "ARB"}]), DEFAULT_PARTNERS)
    periods = E.observation_period(enr, person, K.ids_enrollment(enr, DEFAULT_PARTNERS), RUN_TS)
    plan = periods._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_cdm_source_uses_vocabulary_version_without_collect(spark):
    harvest = table(spark, "harvest", [{"partner": "ARB", "DATAMART_NAME": "Site A", "DATAMARTID": "A1",
                                        "REFRESH_ENCOUNTER_DATE": "2023-09-01"}])
    vocabulary = spark.createDataFrame([("None", "v5 2023"), ("ICD10CM", "x")],
                                       "vocabulary_id string, vocabulary_version string")
    row = E.cdm_source(harvest, vocabulary, RUN_TS).collect()[0]
    assert (row.cdm_source_name, row.vocabulary_version, row.cdm_version_concept_id) == ("Site A", "v5 2023", 756265)


def test_vocabulary_units_fill_unlisted_units(spark):
    from harmonia.operators import vocabulary as V
    from harmonia.schemas import VOCABULARY_SCHEMAS
    concept = spark.createDataFrame(
        [(8645, "unit", "Unit", "UCUM", "Unit", "S", "U/L", dt.date(2000, 1, 1), dt.date(2099, 12, 31), None)],
        VOCABULARY_SCHEMAS["concept"])
    events = spark.createDataFrame([("U/L", None), ("mg/dL", 8840), (None, None)],
                                   "unit_source_value string, unit_concept_id int")
    got = sorted(tuple(r) for r in V.with_vocabulary_units(events, V.unit_concepts_from_vocabulary(concept))
                 .collect() if r[0] is not None)
    assert got == [("U/L", 8645), ("mg/dL", 8840)]


def test_site_units_go_before_shared_units_within_their_site(spark):
    from harmonia.operators.vocabulary import with_site_units
    events = spark.createDataFrame([(1, "ARB", "U", None), (2, "ARB", "mg/dL", 8840), (3, "BLM", "U", None), (4, "ARB", "u", None),
                                    (5, "ARB", None, None), (6, "ARB", "g", 8504)],
                                   "common_id long, partner string, unit_source_value string, unit_concept_id int")
    units = spark.createDataFrame([("ARB", "U", 8510), ("ARB", "U", 8645), ("ARB", "mg/dL", 8753), ("ARB", None, 1), ("ARB", "g", None)],
                                  "partner string, unit_source_value string, unit_concept_id long")
    found = with_site_units(events, units)
    assert found.schema == events.schema
    assert {r["common_id"]: r["unit_concept_id"] for r in found.collect()} == {1: 8510, 2: 8753, 3: None, 4: None, 5: None, 6: 8504}


def test_conversion_applies_site_units_to_lab_results(spark, sf0001):
    from harmonia.plans.context import Conversion
    units = spark.createDataFrame([("ARB", "mg/dL", 1)], "partner string, unit_source_value string, unit_concept_id int")
    conv = Conversion.from_path(spark, sf0001, site_units=units)
    own = F.col("unit_concept_id").eqNullSafe(F.lit(1))
    listed = F.col("unit_source_value").eqNullSafe(F.lit("mg/dL")) & (F.col("partner") == "ARB")
    counts = conv.events_lab_result.select(F.count_if(own), F.count_if(own != listed)).first()
    assert counts[0] > 0 and counts[1] == 0


def test_null_optional_keys_are_spread_over_join_tasks(spark):
    from harmonia.operators.keys import resolve_optional

    # Ten facts name visit E1; the other 3,990 have no visit.
    facts = spark.range(4000).select(F.lit("ARB").alias("partner"),
                                     F.when(F.col("id") < 10, F.lit("E1")).alias("ENCOUNTERID"),
                                     F.col("id").alias("common_id"))
    xwalk = spark.createDataFrame([("ARB", "E1", 1)], "partner string, ENCOUNTERID string, visit_occurrence_id bigint")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = resolve_optional(facts, xwalk, "ENCOUNTERID", "ENCOUNTERID", "visit_occurrence_id",
                               "visit_occurrence_id")
        per_task = out.groupBy(F.spark_partition_id().alias("task")).agg(
            F.count(F.lit(1)).alias("rows"), F.count("visit_occurrence_id").alias("ids")).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(r.rows for r in per_task) == 4000 and sum(r.ids for r in per_task) == 10
    assert len(per_task) > 1 and max(r.rows for r in per_task) < 3990
