import pytest

from harmonia import catalog
from harmonia.operators import extracts_sql as Q
from tests.compare import assert_same, duck

CASES = [
    ("partner_extract_blm_diagnoses", Q.PARTNER_EXTRACT_BLM_DIAGNOSES_SQL),
    ("distinct_facilities", Q.DISTINCT_FACILITIES_SQL),
    ("list_partners", Q.LIST_PARTNERS_SQL),
    ("append_extra_columns", Q.APPEND_EXTRA_COLUMNS_SQL),
    ("date_quality_report", Q.DATE_QUALITY_REPORT_SQL),
    ("orphan_reference_report", Q.ORPHAN_REFERENCE_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_matches_sql(spark, request, tables, name, sql):
    root = request.getfixturevalue(tables)
    assert_same(getattr(catalog, name)(spark, root), duck(root), sql)
