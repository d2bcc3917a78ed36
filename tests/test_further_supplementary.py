"""Supplementary tables of the further extracts, and extracts of linked patients (all rows are made up for the tests)."""

import datetime as dt

import pytest

from harmonia.operators import supplementary as X
from harmonia.operators.extracts import linked_patient_extract

RUN_TS = dt.datetime(2024, 1, 1)
KEPT = {
    "condition": ("CONDITIONID", "CONDITION", ["ONSET_DATE", "RAW_CONDITION_STATUS", "RAW_CONDITION", "RAW_CONDITION_TYPE", "RAW_CONDITION_SOURCE"]),
    "obs_clin": ("OBSCLINID", "OBS_CLIN", ["OBSCLIN_RESULT_SNOMED", "OBSCLIN_ABN_IND", "RAW_OBSCLIN_NAME", "RAW_OBSCLIN_CODE", "RAW_OBSCLIN_TYPE",
                                           "RAW_OBSCLIN_RESULT", "RAW_OBSCLIN_MODIFIER", "RAW_OBSCLIN_UNIT"]),
    "obs_gen": ("OBSGENID", "OBS_GEN", ["OBSGEN_TABLE_MODIFIED", "OBSGEN_ID_MODIFIED", "OBSGEN_ABN_IND", "RAW_OBSGEN_NAME", "RAW_OBSGEN_CODE",
                                        "RAW_OBSGEN_TYPE", "RAW_OBSGEN_RESULT", "RAW_OBSGEN_UNIT"]),
    "dispensing": ("DISPENSINGID", "DISPENSING", ["DISPENSE_SOURCE", "RAW_NDC", "RAW_DISPENSE_DOSE_DISP", "RAW_DISPENSE_DOSE_DISP_UNIT",
                                                  "RAW_DISPENSE_ROUTE"]),
    "med_admin": ("MEDADMINID", "MED_ADMIN", ["MEDADMIN_TYPE", "MEDADMIN_SOURCE", "RAW_MEDADMIN_MED_NAME", "RAW_MEDADMIN_CODE",
                                              "RAW_MEDADMIN_DOSE_ADMIN", "RAW_MEDADMIN_DOSE_ADMIN_UNIT", "RAW_MEDADMIN_ROUTE"]),
    "immunization": ("IMMUNIZATIONID", "IMMUNIZATION", ["VX_RECORD_DATE", "VX_CODE_TYPE", "VX_STATUS", "VX_STATUS_REASON", "VX_BODY_SITE",
                                                        "VX_MANUFACTURER", "VX_EXP_DATE", "RAW_VX_NAME", "RAW_VX_CODE", "RAW_VX_CODE_TYPE",
                                                        "RAW_VX_DOSE", "RAW_VX_DOSE_UNIT", "RAW_VX_ROUTE", "RAW_VX_BODY_SITE", "RAW_VX_STATUS",
                                                        "RAW_VX_STATUS_REASON", "RAW_VX_MANUFACTURER"]),
    "death": (None, "DEATH", ["DEATH_DATE_IMPUTE", "DEATH_SOURCE", "DEATH_MATCH_CONFIDENCE"]),
}


def text_rows(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


@pytest.mark.parametrize("table", KEPT)
def test_columns_without_a_place_are_kept_as_delivered(spark, table):
    key, mapped_from, kept = KEPT[table]
    columns = ["partner", "SOURCE", "PATID", *([key] if key else []), *kept]
    row = lambda site, patient, record: (site, site.lower(), patient, *([record] if key else []), *[f"{c} of {record}" for c in kept])
    source = text_rows(spark, columns, [row("ARB", "P", "R1"), row("ARB", "P", "R1"), row("BLM", "P", "R1"), row("ARB", "unknown", "R2")])
    person = spark.createDataFrame([("ARB", "P", 101), ("BLM", "P", 102)], "partner string, PATID string, person_id long")
    build = getattr(X, f"{table}_supplementary")
    if key:
        own = spark.createDataFrame([("ARB", "R1", 11), ("BLM", "R1", 12), ("ARB", "R2", 13)], f"partner string, {key} string, omop_id long")
        found = build(source, person, own, RUN_TS)
    else:
        found = build(source, person, RUN_TS)
    ids = [f"{table}_supplementary_id"] if key else []
    assert found.columns == ["partner", *ids, "person_id", *kept, "updated", "source", "mapped_from"]
    expected = lambda site, own_id, patient: (site, *([own_id] if key else []), patient, *[f"{c} of R1" for c in kept], RUN_TS, site.lower(), mapped_from)
    assert sorted(map(tuple, found.collect())) == [expected("ARB", 11, 101)] * 2 + [expected("BLM", 12, 102)]


def test_linked_patients_of_one_site(spark):
    patients = text_rows(spark, ["partner", "PATID"], [("ARB", "1"), ("ARB", "2"), ("ARB", "3"), ("BLM", "1")])
    linkage = text_rows(spark, ["PATID", "found_in_arb", "found_in_blm"], [("1", "1", "0"), ("1", "1", "1"), ("2", "0", "1"), ("3", None, "1")])
    assert [(r["partner"], r["PATID"]) for r in linked_patient_extract(patients, linkage, "ARB").collect()] == [("ARB", "1")]
