import pytest

from harmonia import catalog
from harmonia.operators import vocabulary_sql as Q
from tests.compare import assert_same, duck

CASES = [
    ("source_concept_map", Q.SOURCE_CONCEPT_MAP_SQL),
    ("condition_standard_map", Q.CONDITION_STANDARD_MAP_SQL),
    ("drug_standard_map", Q.DRUG_STANDARD_MAP_SQL),
    ("measurement_standard_map", Q.MEASUREMENT_STANDARD_MAP_SQL),
    ("observation_standard_map", Q.OBSERVATION_STANDARD_MAP_SQL),
    ("procedure_standard_map", Q.PROCEDURE_STANDARD_MAP_SQL),
    ("specialty_source_map", Q.SPECIALTY_SOURCE_MAP_SQL),
    ("specialty_standard_map", Q.SPECIALTY_STANDARD_MAP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_concept_map_matches_sql(spark, request, tables, name, sql):
    root = request.getfixturevalue(tables)
    assert_same(getattr(catalog, name)(spark, root), duck(root), sql)


def test_routing_map_matches_sql(spark, sf0001):
    conv = catalog.conversion(spark, sf0001)
    assert_same(conv.routing_map, duck(sf0001), Q.ROUTING_MAP_SQL)
