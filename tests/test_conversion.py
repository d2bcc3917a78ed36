"""Conversion behaviour on a tiny delivery built here (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harmonia.operators import crosswalks as K
from harmonia.operators import vocabulary as V
from harmonia.plans import jobs
from harmonia.plans.context import Conversion
from harmonia.plans.storage import finish_run, latest_run, new_run, write_table
from harmonia.registry import DEFAULT_PARTNERS
from harmonia.schemas import SOURCE_COLUMNS, VOCABULARY_SCHEMAS

RUN_TS = dt.datetime(2024, 1, 1)
D = dt.date(2000, 1, 1)


def table(spark, name, rows):
    cols = SOURCE_COLUMNS[name]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in cols))


def vocab(spark, concepts, edges):
    c = spark.createDataFrame(
        [(cid, f"name {cid}", dom, voc, cls, None, code, D, dt.date(2099, 12, 31), inv)
         for cid, dom, voc, cls, code, inv in concepts], VOCABULARY_SCHEMAS["concept"])
    r = spark.createDataFrame(
        [(a, b, rel, start, dt.date(2099, 12, 31), inv) for a, b, rel, start, inv in edges],
        VOCABULARY_SCHEMAS["concept_relationship"])
    return c, r


@pytest.fixture(scope="module")
def delivery(spark):
    demographic = table(spark, "demographic", [
        {"PATID": "007", "partner": "ARB", "SOURCE": "ARB", "SEX": "F", "BIRTH_DATE": "1984-07-09"},
        {"PATID": "7", "partner": "ARB", "SOURCE": "ARB", "SEX": "m"},
        {"PATID": "007", "partner": "BLM", "SOURCE": "blm", "SEX": None},
        {"PATID": "007", "partner": "ARB", "SOURCE": "ARB", "SEX": "F", "BIRTH_DATE": "1984-07-09"},
    ])
    encounter = table(spark, "encounter", [
        {"ENCOUNTERID": "E1", "partner": "ARB", "SOURCE": "ARB", "PATID": "007", "FACILITYID": "F1",
         "FACILITY_LOCATION": "32601", "FACILITY_TYPE": "HOSPITAL_COMMUNITY", "ADMIT_DATE": "2020-01-05"},
        {"ENCOUNTERID": "E2", "partner": "ARB", "SOURCE": "ARB", "PATID": "007", "FACILITYID": "F1",
         "FACILITY_LOCATION": "32602", "FACILITY_TYPE": "NURSING_HOME"},
    ])
    diagnosis = table(spark, "diagnosis", [
        {"DIAGNOSISID": "D1", "partner": "ARB", "SOURCE": "ARB", "PATID": "007", "ENCOUNTERID": "E1",
         "DX": "A00", "DX_TYPE": "10", "ADMIT_DATE": "2020-01-05", "DX_DATE": "2020-01-06"},
        {"DIAGNOSISID": "D2", "partner": "ARB", "SOURCE": "ARB", "PATID": "007", "ENCOUNTERID": "NOPE",
         "DX": "Z99", "DX_TYPE": "10"},
        {"DIAGNOSISID": "D3", "partner": "ARB", "SOURCE": "ARB", "PATID": "GHOST", "DX": "A00", "DX_TYPE": "10"},
        {"DIAGNOSISID": "D4", "partner": "ARB", "SOURCE": "ARB", "PATID": "007", "DX": "B00", "DX_TYPE": "OT"},
        {"DIAGNOSISID": "D5", "partner": "ARB", "SOURCE": "ARB", "PATID": "007", "DX": "OLD", "DX_TYPE": "10"},
    ])
    vital = table(spark, "vital", [
        {"VITALID": "V1", "partner": "ARB", "SOURCE": "ARB", "PATID": "007", "WT": "150", "HT": "0",
         "SYSTOLIC": "120", "SMOKING": "NI", "MEASURE_DATE": "2020-01-05", "MEASURE_TIME": "7:05"},
        {"VITALID": "V2", "partner": "ARB", "SOURCE": "ARB", "PATID": "007"},
    ])
    prescribing = table(spark, "prescribing", [
        {"PRESCRIBINGID": "RX1", "partner": "ARB", "SOURCE": "ARB", "PATID": "007", "RXNORM_CUI": "111",
         "RX_FREQUENCY": "11", "RAW_RX_MED_NAME": "drug", "RX_QUANTITY": "1,200", "RX_REFILLS": "2"},
        {"PRESCRIBINGID": "RX2", "partner": "ARB", "SOURCE": "ARB", "PATID": "007", "RXNORM_CUI": "222"},
    ])
    concept, relationship = vocab(spark, [
        (1, "Condition", "ICD10CM", "ICD10 code", "A00", None),
        (9, "Condition", "SNOMED", "Clinical Finding", "S9", None),
        (10, "Condition", "SNOMED", "Clinical Finding", "S10", None),
        (99, "Condition", "SNOMED", "Clinical Finding", "S99", None),
        (2, "Observation", "ICD10CM", "ICD10 code", "B00", None),
        (3, "Condition", "ICD10CM", "ICD10 code", "OLD", "D"),
        (20, "Observation", "SiteLocal", "Local code", "B00", None),
        (30, "Drug", "RxNorm", "Clinical Drug", "111", "D"),
        (31, "Drug", "RxNorm", "Clinical Drug", "T1", None),
        (32, "Drug", "RxNorm", "Clinical Drug", "T2", None),
    ], [
        (1, 99, "Maps to", dt.date(2010, 1, 1), None),
        (1, 9, "Maps to", dt.date(2020, 1, 1), None),
        (1, 10, "Maps to", dt.date(2020, 1, 1), "D"),
        (30, 31, "Maps to", D, None),
        (30, 32, "Maps to", D, None),
    ])
    sources = {"demographic": demographic, "encounter": encounter, "diagnosis": diagnosis, "vital": vital,
               "prescribing": prescribing, "concept": concept, "concept_relationship": relationship}
    for name in ("provider", "procedure_records", "lab_result_cm", "lds_address_history", "death_cause"):
        sources[name] = table(spark, name, [])
    return Conversion(spark, sources, RUN_TS)


def test_person_ids_respect_text_and_partner(delivery):
    rows = {(r.partner, r.PATID): r.person_id for r in delivery.ids_person.collect()}
    assert set(rows) == {("ARB", "007"), ("ARB", "7"), ("BLM", "007")}
    assert len(set(rows.values())) == 3
    for (partner, _), pid in rows.items():
        assert pid % 100 == DEFAULT_PARTNERS[partner]


def test_ids_do_not_depend_on_input_split(spark, delivery):
    dx = delivery.src("diagnosis")
    a = sorted(K.ids_diagnosis(dx, DEFAULT_PARTNERS).collect())
    b = sorted(K.ids_diagnosis(dx.repartition(7), DEFAULT_PARTNERS).collect())
    assert a == b and all((r.omop_id // 100) % 100 == 3 for r in a)


def test_latest_edges_choose_greatest_text(delivery):
    rows = [r for r in delivery.condition_standard_map.collect() if r.concept_code == "A00"]
    # 99 is older; 9 and 10 tie on the latest date and 9 wins as text.
    assert [(r.invalid_reason, r.concept_id) for r in rows] == [(None, 9)]


def test_vital_unpivot(delivery):
    ev = delivery.events_vital.collect()
    v1 = sorted((e.common_data_source_value, e.pcornet_code_type) for e in ev)
    assert v1 == [("271649006", "SM"), ("29463-7", "LC")]
    assert all(e.event_start_datetime == dt.datetime(2020, 1, 5, 7, 5) for e in ev)


def test_vital_supplementary_rows(delivery):
    rows = delivery.supplementary("vital_supplementary").collect()
    assert sorted(r.vital_supplementary_id is None for r in rows) == [False, False, True]


def test_routing_by_domain(delivery):
    cond = delivery.routed_table("condition_occurrence").collect()
    obs = delivery.routed_table("observation").collect()
    # D3's patient is unknown and D5's code is invalid, so only D1 is a condition.
    assert [r.condition_concept_id for r in cond] == [9]
    assert all(r.visit_occurrence_id is not None for r in cond)
    # D2's code is unknown; D4 (type OT, so NI) matches the unlisted vocabulary only.
    assert [(r.observation_source_value, r.observation_source_concept_id) for r in obs] == [("B00", 20)]
    assert obs[0].visit_occurrence_id is None


def test_drug_exposure(delivery):
    rows = delivery.drug_exposure_from_prescribing.collect()
    assert sorted(r.drug_concept_id for r in rows) == [31, 32]
    assert len({r.drug_exposure_id for r in rows}) == 1
    assert {r.sig for r in rows} == {"drug Once"} and {r.quantity for r in rows} == {None}
    assert {r.refills for r in rows} == {2.0}


def test_care_site_two_zips_one_id(delivery):
    rows = delivery.care_site.collect()
    assert len(rows) == 2 and len({r.care_site_id for r in rows}) == 1
    assert {r.place_of_service_concept_id for r in rows} == {4021523, 45496309}


def test_person_rows_repeat_with_recodes(delivery):
    rows = delivery.person.collect()
    assert len(rows) == 4
    blm = [r for r in rows if r.partner == "BLM"][0]
    assert blm.gender_concept_id == 0 and blm.year_of_birth == 1800 and blm.source == "blm"


def test_merge_keeps_issued_ids(spark, delivery):
    issued = K.ids_person(delivery.src("demographic").where(F.col("PATID") != "7"), DEFAULT_PARTNERS)
    merged = K.merge_crosswalk(issued, delivery.src("demographic"), "PATID", "person_id", DEFAULT_PARTNERS)
    old = {(r.partner, r.PATID): r.person_id for r in issued.collect()}
    new = {(r.partner, r.PATID): r.person_id for r in merged.collect()}
    assert all(new[k] == v for k, v in old.items())
    assert len(set(new.values())) == len(new) == 3
    again = K.merge_crosswalk(merged, delivery.src("demographic"), "PATID", "person_id", DEFAULT_PARTNERS)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_routing_map_has_no_invalid_source_concepts(delivery):
    codes = {r.concept_code for r in delivery.routing_map.collect()}
    assert "OLD" not in codes and V.ROUTED_DOMAINS


@pytest.fixture(scope="module")
def full_delivery(spark, delivery):
    """The tiny delivery plus every source a partner may add (made-up rows)."""
    extra = {
        "condition": table(spark, "condition", [
            {"CONDITIONID": "C1", "partner": "ARB", "SOURCE": "ARB", "PATID": "007", "ENCOUNTERID": "E1",
             "CONDITION": "A00", "CONDITION_TYPE": "10", "REPORT_DATE": "2020-02-01"},
            {"CONDITIONID": "C2", "partner": "ARB", "SOURCE": "ARB", "PATID": "GHOST", "CONDITION": "A00",
             "CONDITION_TYPE": "10"}]),
        "obs_clin": table(spark, "obs_clin", [
            {"OBSCLINID": "O1", "partner": "ARB", "SOURCE": "ARB", "PATID": "007", "OBSCLIN_CODE": "B00",
             "OBSCLIN_TYPE": "UN", "OBSCLIN_RESULT_NUM": "5", "OBSCLIN_START_DATE": "2020-03-01"}]),
        "obs_gen": table(spark, "obs_gen", []),
        "enrollment": table(spark, "enrollment", [
            {"PATID": "007", "partner": "ARB", "SOURCE": "ARB", "ENR_START_DATE": "2020-01-01",
             "ENR_END_DATE": "2020-12-31", "ENR_BASIS": "I"}]),
        "death": table(spark, "death", [{"PATID": "7", "partner": "ARB", "SOURCE": "ARB",
                                         "DEATH_DATE": "2021-05-06"}]),
        "harvest": table(spark, "harvest", [{"partner": "ARB", "DATAMART_NAME": "Site A", "DATAMARTID": "A1"}]),
        "vocabulary": spark.createDataFrame([("None", "v5 test")], "vocabulary_id string, vocabulary_version string"),
        "med_admin": table(spark, "med_admin", [
            {"MEDADMINID": "M1", "partner": "ARB", "SOURCE": "ARB", "PATID": "007", "MEDADMIN_CODE": "111",
             "MEDADMIN_TYPE": "RX"}]),
    }
    return Conversion(spark, {**delivery.sources, **extra}, RUN_TS)


def test_optional_sources_join_the_routed_events(full_delivery):
    cond = full_delivery.routed_table("condition_occurrence").collect()
    assert sorted((r.mapped_from, r.condition_concept_id) for r in cond) == [("CONDITION", 9), ("DIAGNOSIS", 9)]
    obs = full_delivery.routed_table("observation").collect()
    assert sorted((r.mapped_from, r.value_as_number) for r in obs) == [("DIAGNOSIS", None), ("OBS_CLIN", 5.0)]


def test_convert_all_writes_optional_tables(spark, full_delivery):
    import tempfile

    root = tempfile.mkdtemp(prefix="harmonia-test-")
    built = {r.crosswalk for r in jobs.build_crosswalks(full_delivery, f"{root}/mappings").collect()}
    assert {"ids_condition", "ids_obs_clin", "ids_enrollment", "ids_med_admin"} <= built
    stored = jobs.stored_mappings(spark, f"{root}/mappings")
    assert "ids_condition" in stored and "ids_dispensing" not in stored
    conv = Conversion(spark, full_delivery.sources, RUN_TS, stored=stored)
    counts = {(r.target_table, r.partner): r.rows for r in jobs.convert_all(conv, f"{root}/omop").collect()}
    omop = latest_run(spark, f"{root}/omop")
    assert counts[("observation_period", "ARB")] == 1
    assert counts[("death", "ARB")] == 1
    assert counts[("cdm_source", "ARB")] == 1
    # C2's patient is unknown, so it has neither a supplementary row nor an occurrence.
    assert counts[("condition_supplementary", "ARB")] == 1
    assert counts[("condition_occurrence", "ARB")] == 2
    # RX1 and M1 share code 111, which maps to two standard drugs; RX2's code is unknown.
    assert counts[("drug_exposure", "ARB")] == 4
    written = spark.read.parquet(f"{omop}/condition_occurrence").where(F.col("mapped_from") == "CONDITION")
    cid = written.collect()[0].condition_occurrence_id
    assert cid == stored["ids_condition"].where(F.col("CONDITIONID") == "C1").collect()[0].omop_id


def test_crosswalks_with_a_repeated_id_are_never_read(spark, delivery, tmp_path):
    repeated = spark.createDataFrame([("ARB", "007", 1), ("ARB", "7", 1)], "partner string, PATID string, person_id long")
    conv = Conversion(spark, delivery.sources, RUN_TS, stored={"ids_person": repeated})
    with pytest.raises(jobs.DuplicateIdError):
        jobs.build_crosswalks(conv, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        jobs.stored_mappings(spark, str(tmp_path))


def test_the_last_finished_run_is_read(spark, tmp_path):
    first, second, _ = (new_run(str(tmp_path)) for _ in range(3))
    finish_run(spark, str(tmp_path), first)
    finish_run(spark, str(tmp_path), second)
    assert latest_run(spark, str(tmp_path)) == second


def test_stored_crosswalk_grows_by_new_keys_only(spark, tmp_path):
    # Made-up patients; one has no id.
    known = table(spark, "demographic", [{"PATID": p, "partner": "ARB"} for p in ("1", "2")])
    delivery = table(spark, "demographic", [{"PATID": p, "partner": s} for p, s in
                                            (("1", "ARB"), ("3", "ARB"), (None, "ARB"), ("1", "BLM"))])
    path = str(tmp_path / "ids")
    write_table(K.ids_person(known, DEFAULT_PARTNERS), path, ("partner",))
    issued = {tuple(r) for r in spark.read.parquet(path).select("partner", "PATID", "person_id").collect()}
    merged = [tuple(r) for r in jobs.upsert_crosswalk(spark, path, delivery, "PATID", "person_id").collect()]
    assert issued < set(merged) and len(merged) == len({r[2] for r in merged}) == 5
    again = jobs.upsert_crosswalk(spark, path, delivery, "PATID", "person_id").collect()
    assert {tuple(r) for r in again} == set(merged) and len(again) == 5
