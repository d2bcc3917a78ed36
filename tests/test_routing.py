import pytest

from harmonia import catalog
from harmonia.operators import routing_sql as Q
from harmonia.operators.routing import CODE_COLUMNS, with_routed_codes
from tests.compare import assert_same, duck
from tests.test_conversion import table

CASES = [
    ("condition_occurrence", Q.CONDITION_OCCURRENCE_SQL, "condition_occurrence_id"),
    ("procedure_occurrence", Q.PROCEDURE_OCCURRENCE_SQL, "procedure_occurrence_id"),
    ("measurement", Q.MEASUREMENT_SQL, "measurement_id"),
    ("observation", Q.OBSERVATION_SQL, "observation_id"),
]


@pytest.mark.parametrize("name,sql,id_col", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_routed_table_matches_sql(spark, request, tables, name, sql, id_col):
    root = request.getfixturevalue(tables)
    assert_same(getattr(catalog, name)(spark, root), duck(root), sql)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_condition_counts_match_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(catalog.condition_counts_by_partner(spark, root), duck(root), Q.CONDITION_COUNTS_BY_PARTNER_SQL)


def test_routing_summary_matches_sql(spark, sf0001):
    assert_same(catalog.routing_summary(spark, sf0001), duck(sf0001), Q.ROUTING_SUMMARY_SQL)


def test_approx_patients_within_five_percent(spark, sf0001):
    exact = {(r[0], r[1]): r[2] for r in duck(sf0001).execute(
        f"SELECT partner, measurement_concept_id, count(DISTINCT person_id) FROM ({Q.MEASUREMENT_SQL}) GROUP BY ALL"
    ).fetchall()}
    got = {(r[0], r[1]): r[2] for r in catalog.approx_patients_per_concept(spark, sf0001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_codes_that_no_event_is_routed_by_go_first(spark):
    codes = spark.createDataFrame([("718-7", "LC"), ("PX1", "NI"), ("A00", "10")], "concept_code string, code_type string")
    labs = table(spark, "lab_result_cm", [
        {"LAB_RESULT_CM_ID": "both", "LAB_LOINC": "718-7", "LAB_PX": "PX1"},
        {"LAB_RESULT_CM_ID": "order", "LAB_LOINC": "0-0", "LAB_PX": "PX1", "LAB_PX_TYPE": "OT"},
        {"LAB_RESULT_CM_ID": "result", "LAB_LOINC": "718-7", "LAB_PX": "PX1", "LAB_PX_TYPE": "CH"},
        {"LAB_RESULT_CM_ID": "none", "LAB_LOINC": "0-0"}])
    kept = with_routed_codes(labs, CODE_COLUMNS["lab_result_cm"], codes)
    assert kept.columns == labs.columns
    assert {(r.LAB_RESULT_CM_ID, r.LAB_LOINC, r.LAB_PX) for r in kept.collect()} == {
        ("both", "718-7", "PX1"), ("order", None, "PX1"), ("result", "718-7", None)}
    diagnoses = table(spark, "diagnosis", [{"DIAGNOSISID": str(i), "DX": dx, "DX_TYPE": kind} for i, (dx, kind) in enumerate(
        [("A00", "10"), ("A00", "10"), (" A00", "10"), ("A00", "09"), ("A00", None), (None, "10")])])
    assert {r.DIAGNOSISID for r in with_routed_codes(diagnoses, CODE_COLUMNS["diagnosis"], codes).collect()} == {"0", "1"}


@pytest.mark.parametrize("name", ["measurement", "observation", "condition_occurrence", "procedure_occurrence"])
def test_events_are_not_shuffled_by_code(spark, sf0001, name):
    plan = getattr(catalog, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(common_data_source_value" not in plan
