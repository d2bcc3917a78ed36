import pytest

from harmonia import catalog
from harmonia.operators import supplementary_sql as Q
from tests.compare import assert_same, duck

CASES = [
    ("demographic_supplementary", Q.DEMOGRAPHIC_SUPPLEMENTARY_SQL),
    ("encounter_supplementary", Q.ENCOUNTER_SUPPLEMENTARY_SQL),
    ("diagnosis_supplementary", Q.DIAGNOSIS_SUPPLEMENTARY_SQL),
    ("procedures_supplementary", Q.PROCEDURES_SUPPLEMENTARY_SQL),
    ("lab_result_cm_supplementary", Q.LAB_RESULT_CM_SUPPLEMENTARY_SQL),
    ("prescribing_supplementary", Q.PRESCRIBING_SUPPLEMENTARY_SQL),
    ("provider_supplementary", Q.PROVIDER_SUPPLEMENTARY_SQL),
    ("vital_supplementary", Q.VITAL_SUPPLEMENTARY_SQL),
    ("lds_address_history_supplementary", Q.LDS_ADDRESS_HISTORY_SUPPLEMENTARY_SQL),
    ("death_cause_supplementary", Q.DEATH_CAUSE_SUPPLEMENTARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_supplementary_matches_sql(spark, request, tables, name, sql):
    root = request.getfixturevalue(tables)
    assert_same(getattr(catalog, name)(spark, root), duck(root), sql)
