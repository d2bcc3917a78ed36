"""Lab results converted as they arrive (all rows are made up for the tests)."""

import datetime as dt

from harmonia.operators import crosswalks as K
from harmonia.registry import DEFAULT_PARTNERS
from harmonia.streaming.lab_stream import issue_ids, read_stream_output, start_lab_stream
from tests.test_conversion import table


def results(spark, **values):
    """One lab result of patient P for each id, with its value."""
    return table(spark, "lab_result_cm", [
        {"LAB_RESULT_CM_ID": key, "partner": "ARB", "PATID": "P", "LAB_LOINC": "718-7", "LAB_PX": "PX", "RESULT_NUM": value}
        for key, value in values.items()])


def test_streamed_results_keep_their_ids_after_a_restart(spark, tmp_path):
    mappings = {
        "ids_person": K.ids_person(table(spark, "demographic", [{"PATID": "P", "partner": "ARB"}]), DEFAULT_PARTNERS),
        "ids_visit": spark.createDataFrame([], "partner string, ENCOUNTERID string, visit_occurrence_id long"),
        "routing_map": spark.createDataFrame(
            [("Measurement", "718-7", "LC", 1, 2), ("Measurement", "PX", "NI", 3, 4)],
            "domain string, concept_code string, code_type string, source_concept_id int, concept_id int")}
    arrivals, out, ids, progress = (str(tmp_path / name) for name in ("arrivals", "out", "ids", "progress"))

    def run():
        start_lab_stream(spark, arrivals, out, ids, progress, mappings, dt.datetime(2024, 1, 1)).awaitTermination()
        rows = read_stream_output(spark, out).collect()
        assert {(r.mapped_from, r.measurement_id // 100 % 100) for r in rows} == {("LAB_RESULT_CM", 1), ("LAB_RESULT_CM_PX", 14)}
        return sorted((r.value_as_number, r.measurement_id) for r in rows if r.mapped_from == "LAB_RESULT_CM")

    results(spark, L1="1", L2="2").coalesce(1).write.parquet(arrivals)
    first = run()
    assert [value for value, _ in first] == [1, 2]
    results(spark, L2="2", L3="3").coalesce(1).write.mode("append").parquet(arrivals)
    second = run()
    assert [value for value, _ in second] == [1, 2, 2, 3]
    assert set(first) < set(second) and len({number for _, number in second}) == 3


def test_a_replayed_batch_gives_the_same_ids(spark, tmp_path):
    def issued(batch_id, **values):
        rows = issue_ids(results(spark, **values), batch_id, "ids_lab_result", str(tmp_path), DEFAULT_PARTNERS)
        return {r.LAB_RESULT_CM_ID: r.omop_id for r in rows.collect()}

    first = issued(0, L1="1")
    second = issued(1, L1="1", L2="2")
    assert issued(1, L1="1", L2="2") == second and first.items() < second.items()
    assert len(set(second.values())) == 2
