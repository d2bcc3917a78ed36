import pytest

from harmonia import catalog
from harmonia.operators import events_sql as Q
from tests.compare import assert_same, duck, normalize

CASES = [
    ("events_lab_result", Q.EVENTS_LAB_RESULT_SQL),
    ("events_lab_procedure", Q.EVENTS_LAB_PROCEDURE_SQL),
    ("events_procedure", Q.EVENTS_PROCEDURE_SQL),
    ("events_diagnosis", Q.EVENTS_DIAGNOSIS_SQL),
    ("events_vital", Q.EVENTS_VITAL_SQL),
    ("events_death_cause", Q.EVENTS_DEATH_CAUSE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_events_match_sql(spark, request, tables, name, sql):
    root = request.getfixturevalue(tables)
    assert_same(getattr(catalog, name)(spark, root), duck(root), sql)


@pytest.mark.parametrize("name", ["events_lab_result", "events_vital", "events_death_cause",
                                  "lab_result_cm_supplementary"])
def test_minting_in_place_gives_the_same_rows(spark, odd, name):
    from harmonia.plans.context import Conversion
    from harmonia.sources.tables import TableSet
    from tests.conftest import RUN_TS

    def rows(in_place):
        conv = Conversion(spark, TableSet(spark, odd), RUN_TS, mint_in_place=in_place)
        df = conv.supplementary(name) if name.endswith("_supplementary") else getattr(conv, name)
        return normalize([tuple(r) for r in df.collect()])

    assert rows(True) == rows(False)
