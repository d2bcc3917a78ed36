"""Eras, stays, addresses and record timing (all rows built here are made up for the tests)."""

import datetime as dt

import pytest

from harmonia import catalog
from harmonia.operators import eras, eras_sql, incidence_sql, timelines, timelines_sql
from harmonia.registry import DEFAULT_PARTNERS
from tests.compare import assert_same, duck
from tests.test_conversion import table

DAY = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
@pytest.mark.parametrize("name, sql, left_out", [
    ("condition_era", eras_sql.CONDITION_ERA_SQL, "condition_era_id"), ("dose_era", eras_sql.DOSE_ERA_SQL, "dose_era_id"),
    ("record_timing_report", timelines_sql.RECORD_TIMING_REPORT_SQL, None), ("visit_home_location", timelines_sql.VISIT_HOME_LOCATION_SQL, None),
    ("inferred_visits", timelines_sql.INFERRED_VISITS_SQL, None),
    ("inpatient_stays", timelines_sql.INPATIENT_STAYS_SQL, None), ("condition_incidence", incidence_sql.CONDITION_INCIDENCE_SQL, None)])
def test_table_matches_sql(spark, request, tables, name, sql, left_out):
    root = request.getfixturevalue(tables)
    df = getattr(catalog, name)(spark, root)
    assert_same(df, duck(root), sql, [c for c in df.columns if c != left_out])
    if left_out:
        assert df.select(left_out).distinct().count() == df.count()


def test_drug_eras_match_days_counted_one_by_one(spark, odd, tmp_path):
    catalog.drug_exposure_all_sources(spark, odd).write.parquet(str(tmp_path / "exposures"))
    df = catalog.drug_era(spark, odd)
    sql = eras_sql.drug_era_sql(f"read_parquet('{tmp_path}/exposures/*.parquet')")
    assert_same(df, duck(odd), sql, [c for c in df.columns if c != "drug_era_id"])


def test_events_without_a_visit_get_the_one_they_happened_in(spark):
    visits = spark.createDataFrame(
        [("ARB", 1, 11, DAY(0), DAY(20)), ("ARB", 1, 12, DAY(5), DAY(9)), ("ARB", 1, 14, DAY(5), DAY(7)), ("ARB", 1, 13, DAY(5), DAY(7)),
         ("ARB", 1, 15, DAY(30), DAY(29)), ("ARB", 1, 16, dt.date(1900, 1, 1), DAY(90)), ("BLM", 1, 17, DAY(40), DAY(40))],
        "partner string, person_id long, visit_occurrence_id long, visit_start_date date, visit_end_date date")
    on = [(1, DAY(4), None), (2, DAY(6), None), (3, DAY(8), None), (4, DAY(10), None), (5, DAY(30), None), (6, DAY(29), None),
          (7, DAY(40), None), (8, dt.date(1900, 1, 1), None), (9, DAY(6), 99), (2, DAY(6), None)]
    events = spark.createDataFrame([("ARB", 1, *e) for e in on],
                                   "partner string, person_id long, common_id long, event_start_date date, visit_occurrence_id long")
    found = timelines.infer_visits(events, visits)
    assert found.schema == events.schema
    assert sorted((r["common_id"], r["visit_occurrence_id"]) for r in found.collect()) == [
        (1, 11), (2, 13), (2, 13), (3, 12), (4, 11), (5, 15), (6, None), (7, None), (8, None), (9, 99)]


def occurrences(spark, spans):
    rows = [("ARB", 1, concept, n, DAY(a), DAY(b)) for n, (concept, a, b) in enumerate(spans)]
    return spark.createDataFrame(rows, "partner string, person_id long, condition_concept_id int, condition_occurrence_id long, "
                                       "condition_start_date date, condition_end_date date")


def test_condition_eras_join_nested_and_near_records(spark):
    spans = [(7, 0, 100), (7, 10, 20), (7, 130, 130),  # nested, then 30 days after the latest end
             (7, 161, 150),  # 31 days later, and it ends before it starts
             (8, 0, 0), (None, 0, 0)]
    rows = occurrences(spark, spans)
    unknown = occurrences(spark, [(9, 0, 0)]).selectExpr("partner", "person_id", "condition_concept_id", "condition_occurrence_id",
                                                          "date'1900-01-01' AS condition_start_date", "condition_end_date")
    found = eras.condition_era(rows.union(rows).union(unknown), DEFAULT_PARTNERS).collect()
    assert {tuple(r)[3:] for r in found} == {(7, DAY(0), DAY(130), 3), (7, DAY(161), DAY(161), 1), (8, DAY(0), DAY(0), 1)}
    assert {r["condition_era_id"] for r in found} == {r["condition_era_id"] for r in eras.condition_era(rows, DEFAULT_PARTNERS).collect()}


def test_one_record_on_two_days_counts_once_in_an_era(spark):
    rows = occurrences(spark, [(7, 0, 0), (7, 5, 5), (7, 90, 90)]).selectExpr(
        "partner", "person_id", "condition_concept_id", "1L AS condition_occurrence_id", "condition_start_date", "condition_end_date")
    assert [r["condition_occurrence_count"] for r in eras.condition_era(rows, DEFAULT_PARTNERS).collect()] == [1, 1]


def test_overlapping_doses_add_up(spark):
    rows = [(1, 0, 9, 10.0), (2, 5, 14, 0.1), (2, 5, 14, 0.1), (3, 10, 12, 10.0), (4, 20, 20, 3.0), (5, 21, 21, 3.0)]
    doses = spark.createDataFrame([("ARB", 1, 7, "mg", i, DAY(a), DAY(b), d) for i, a, b, d in rows],
                                  "partner string, person_id long, drug_concept_id int, unit_source_value string, drug_exposure_id long, "
                                  "start date, end date, daily_dose double")
    found = sorted((r["dose_era_start_date"], r["dose_era_end_date"], r["dose_value"]) for r in eras.dose_era(doses, DEFAULT_PARTNERS).collect())
    assert found == [(DAY(0), DAY(4), 10.0), (DAY(5), DAY(12), 10.1), (DAY(13), DAY(14), 0.1), (DAY(20), DAY(21), 3.0)]


def test_records_are_timed_once_each(spark):
    patient = {"partner": "ARB", "PATID": "P"}
    enrollment = [("ARB", "P", a, b) for a, b in [("2020-01-01", "2020-01-31"), ("2020-01-10", "2020-01-20"), ("2020-03-01", "?"), ("?", None),
                                                  ("2019-12-05", "2019-12-01")]]
    dates = ["2020-01-01", "2020-01-31", "2020-02-01", "2020-03-01", "2030-01-01", "2019-12-03", "1999-12-31", "bad", None]
    tables = {
        "demographic": table(spark, "demographic", [patient | {"BIRTH_DATE": d} for d in ("2001-01-01", "2000-01-01", "bad")]),
        "death": spark.createDataFrame([("ARB", "P", "2025-01-01"), ("ARB", "P", "2024-01-01")], "partner string, PATID string, DEATH_DATE string"),
        "enrollment": spark.createDataFrame(enrollment, "partner string, PATID string, ENR_START_DATE string, ENR_END_DATE string"),
        "vital": table(spark, "vital", [patient | {"MEASURE_DATE": d} for d in dates] * 2 + [{"partner": "ARB", "MEASURE_DATE": "2020-01-05"}]),
        "encounter": table(spark, "encounter", [patient])}
    report = timelines.record_timing_report(tables)
    assert {tuple(r) for r in report.collect()} == {("ARB", "vital", 15, 2, 2, 7), ("ARB", "encounter", 0, 0, 0, 0)}
    # Each window holds all rows of its task.
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
