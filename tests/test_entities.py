import pytest

from harmonia import catalog
from harmonia.operators import entities_sql as Q
from tests.compare import assert_same, duck

CASES = [
    ("person", Q.PERSON_SQL),
    ("omop_provider", Q.OMOP_PROVIDER_SQL),
    ("location", Q.LOCATION_SQL),
    ("care_site", Q.CARE_SITE_SQL),
    ("visit_occurrence", Q.VISIT_OCCURRENCE_SQL),
    ("specimen", Q.SPECIMEN_SQL),
    ("drug_exposure_from_prescribing", Q.DRUG_EXPOSURE_FROM_PRESCRIBING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_entity_table_matches_sql(spark, request, tables, name, sql):
    root = request.getfixturevalue(tables)
    assert_same(getattr(catalog, name)(spark, root), duck(root), sql)
