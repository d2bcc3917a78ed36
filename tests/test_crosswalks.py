import pytest

from harmonia import catalog
from harmonia.functions.codes import composite_key
from harmonia.functions.ids import mint_ids, with_ids_in_place
from harmonia.operators import crosswalks_sql as Q
from harmonia.registry import DEFAULT_PARTNERS
from tests.compare import assert_same, duck

CASES = [
    ("ids_person", Q.IDS_PERSON_SQL),
    ("ids_provider", Q.IDS_PROVIDER_SQL),
    ("ids_visit", Q.IDS_VISIT_SQL),
    ("ids_care_site", Q.IDS_CARE_SITE_SQL),
    ("ids_location", Q.IDS_LOCATION_SQL),
    ("ids_address", Q.IDS_ADDRESS_SQL),
    ("ids_diagnosis", Q.IDS_DIAGNOSIS_SQL),
    ("ids_procedures", Q.IDS_PROCEDURES_SQL),
    ("ids_lab_result", Q.IDS_LAB_RESULT_SQL),
    ("ids_lab_procedure", Q.IDS_LAB_PROCEDURE_SQL),
    ("ids_specimen", Q.IDS_SPECIMEN_SQL),
    ("ids_prescribing", Q.IDS_PRESCRIBING_SQL),
    ("ids_vital", Q.IDS_VITAL_SQL),
    ("patient_location", Q.PATIENT_LOCATION_SQL),
    ("ids_death_cause", Q.IDS_DEATH_CAUSE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_crosswalk_matches_sql(spark, request, tables, name, sql):
    root = request.getfixturevalue(tables)
    assert_same(getattr(catalog, name)(spark, root), duck(root), sql)


def test_ids_in_place_equal_minted_crosswalk(spark):
    """Minting on the fact rows gives each row its key's crosswalk id, NULL and repeated keys too."""
    a, b = list(DEFAULT_PARTNERS)[:2]
    rows = [(a, "k1", "x"), (a, "k1", "y"), (a, None, "z"), (a, None, "w"), (a, "", "v"), (a, "k2", "u"),
            (b, "k1", "t"), (b, "k3", None)] + [(a, f"k{i}", "r") for i in range(4, 400)]
    facts = spark.createDataFrame(rows, "partner string, K string, payload string")
    crosswalk = mint_ids(facts.select("partner", "K"), ["K"], "id", DEFAULT_PARTNERS, 7)
    expected = {(r.partner, r.K): r.id for r in crosswalk.collect()}
    got = with_ids_in_place(facts, ["K"], "id", DEFAULT_PARTNERS, 7).collect()
    assert len(got) == len(rows)
    assert all(r.id == expected[(r.partner, r.K)] for r in got)


def test_composite_ids_in_place_equal_minted_crosswalk(spark):
    p = list(DEFAULT_PARTNERS)[0]
    rows = [(p, "a", None), (p, "a", None), (p, None, "b"), (p, None, None), (p, "a", "b"), (p, "c", "b")]
    facts = spark.createDataFrame(rows, "partner string, K1 string, K2 string")
    h = composite_key("K1", "K2")
    crosswalk = mint_ids(facts, ["K1", "K2"], "id", DEFAULT_PARTNERS, 13, hash_col=h)
    expected = {(r.K1, r.K2): r.id for r in crosswalk.collect()}
    got = with_ids_in_place(facts, ["K1", "K2"], "id", DEFAULT_PARTNERS, 13, hash_col=h).collect()
    assert sorted(r.id for r in got) == sorted(expected[(k1, k2)] for _, k1, k2 in rows)
    assert all(r.id == expected[(r.K1, r.K2)] for r in got)
