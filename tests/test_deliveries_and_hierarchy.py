"""Site deliveries, patient sketches, streamed counts and concept ancestors (all rows are made up for the tests)."""

import random
from collections import Counter, defaultdict

import pytest

from harmonia import catalog
from harmonia.operators import patient_counts
from harmonia.operators.ancestors import concept_ancestor
from harmonia.operators.routing_sql import CONDITION_OCCURRENCE_SQL, MEASUREMENT_SQL
from harmonia.plans import deliveries
from harmonia.streaming import daily_counts
from tests.compare import duck
from tests.test_conversion import D, table, vocab


def visits(spark, *rows):
    return spark.createDataFrame(rows, "partner string, visit long")


def test_a_delivery_replaces_one_site_only(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    current = lambda: sorted(tuple(r) for r in deliveries.read_current(spark, root).collect())
    deliveries.take_in(visits(spark, ("ARB", 1), ("ARB", 1), ("BLM", 2)), root, ["ARB", "BLM", "CDR"])
    assert current() == [("ARB", 1), ("ARB", 1), ("BLM", 2)]

    class Stopped(Exception):
        pass

    def stop():
        raise Stopped

    with monkeypatch.context() as patch:  # the rows are written, but the job ends before it names them
        patch.setattr(deliveries.time, "time", stop)
        with pytest.raises(Stopped):
            deliveries.take_in(visits(spark, ("ARB", 3)), root, ["ARB"])
    assert current() == [("ARB", 1), ("ARB", 1), ("BLM", 2)]
    for _ in range(2):
        deliveries.take_in(visits(spark, ("ARB", 3), ("ARB", 4)), root, ["ARB"])
        assert current() == [("ARB", 3), ("ARB", 4), ("BLM", 2)]
    with pytest.raises(ValueError, match="other than"):
        deliveries.take_in(visits(spark, ("BLM", 5)), root, ["ARB"])
    deliveries.take_in(visits(spark), root, ["ARB"])
    assert current() == [("BLM", 2)]


def test_changes_equal_pairing_rows_by_hand(spark, tmp_path):
    rng = random.Random(4)
    sides = [[(rng.choice("PQ"), rng.choice("1234"), rng.choice(["", "x", "y", None])) for _ in range(n)] for n in (60, 70)]
    old, new = (spark.createDataFrame(s, "partner string, id string, note string") for s in sides)
    want = defaultdict(Counter)
    counts = [Counter(s) for s in sides]
    left = [counts[0] - counts[1], counts[1] - counts[0]]
    for site in "PQ":
        of = lambda c, *key: sum(n for row, n in c.items() if row[: 1 + len(key)] == (site, *key))
        changed = {k: min(of(left[0], k), of(left[1], k)) for k in "1234"}
        want[site] = (of(counts[0]), of(counts[1]), of(counts[0] & counts[1]), sum(changed.values()),
                      of(left[0]) - sum(changed.values()), of(left[1]) - sum(changed.values()))
    found = deliveries.delivery_changes(old, new, "id", str(tmp_path / "changes")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == dict(want)
    stored = spark.read.parquet(str(tmp_path / "changes" / "rows")).collect()
    sizes = Counter()
    for r in stored:
        sizes[r["partner"], r["change"]] += r["copies"]
    assert sizes == +Counter({(s, c): n for s, w in want.items() for c, n in zip(("changed from", "changed to", "removed", "added"), (w[3], w[3], *w[4:]))})
    for side, names in ((0, ("changed from", "removed")), (1, ("changed to", "added"))):
        again = Counter()
        for r in stored:
            if r["change"] in names:
                again[r["partner"], r["id"], r["note"]] += r["copies"]
        assert again == left[side]


def test_rows_are_digested_once_for_a_join(spark):
    rows = spark.createDataFrame([("ARB", None), ("ARB", "")], "partner string, note string")
    digested = rows.withColumn("digest", deliveries._digest(rows))
    assert digested.distinct().count() == 2
    plan = digested.join(digested.select("digest").distinct(), "digest", "left_semi")._jdf.queryExecution().optimizedPlan().toString()
    assert "isnotnull" not in plan.lower()


def test_streamed_counts_survive_stops_and_late_results(spark, tmp_path):
    arrivals, out, progress = (str(tmp_path / n) for n in ("arrivals", "out", "progress"))
    rows = [("718-7", "2020-01-01", "positive"), ("718-7", "2020-1-1", "NEGATIVE"), ("718-7", "2020-02-30", "POSITIVE"), (None, None, None)]
    lots = [rows[:3], rows[1:], rows[:1]]  # results of the first day keep arriving
    for lot in lots:
        table(spark, "lab_result_cm", [{"LAB_RESULT_CM_ID": "L", "partner": "ARB", "LAB_LOINC": c, "RESULT_DATE": d, "RESULT_QUAL": q} for c, d, q in lot]
              ).repartition(2).write.mode("append").parquet(arrivals)
        daily_counts.start_daily_counts(spark, arrivals, out, progress).awaitTermination()
    found = {(r["LAB_LOINC"], str(r["result_day"])): (r["results"], r["positives"]) for r in daily_counts.read_daily_counts(spark, out).collect()}
    assert found == {("718-7", "2020-01-01"): (4, 2), ("718-7", "None"): (2, 2), (None, "None"): (1, 0)}


def test_patient_sketches_merge_deliveries(spark, sf0001, tmp_path):
    conv, path = catalog.conversion(spark, sf0001), str(tmp_path / "sketches")
    tables = {name: conv.routed_table(name) for name in ("condition_occurrence", "measurement")}
    early = {name: df.where("person_id % 3 > 0") for name, df in tables.items()}
    for delivery in (early, tables, tables):
        patient_counts.add_delivery(delivery, path)
    found = {tuple(r)[:4]: r["approx_patients"] for r in patient_counts.patient_counts(spark, path).collect()}
    exact = duck(sf0001).execute(f"""
        SELECT partner, domain_id, concept_id, grouping(partner, domain_id, concept_id) AS g, count(DISTINCT person_id) FROM (
            SELECT partner, 'Condition' AS domain_id, condition_concept_id AS concept_id, person_id FROM ({CONDITION_OCCURRENCE_SQL})
            UNION ALL SELECT partner, 'Measurement', measurement_concept_id, person_id FROM ({MEASUREMENT_SQL}))
        GROUP BY GROUPING SETS ((partner, domain_id, concept_id), (partner, domain_id), (partner), (domain_id, concept_id), (domain_id), ())""").fetchall()
    names = {0: "partner,domain_id,concept_id", 1: "partner,domain_id", 3: "partner", 4: "domain_id,concept_id", 5: "domain_id", 7: "all"}
    assert len(found) == len(exact)
    assert all(found[names[g], p, d, c] == pytest.approx(n, rel=0.05) for p, d, c, g, n in exact)


def chains(edges, nodes):
    """Distances by brute force: the shortest chain, and the longest or None if it can go round a cycle."""
    parents = defaultdict(set)
    for child, parent in edges:
        parents[child].add(parent)
    found = {}
    for start in nodes:
        level, reached = {start}, {}
        for steps in range(1, 3 * len(nodes)):  # a chain longer than all nodes has gone round a cycle
            level = {p for c in level for p in parents[c]}
            for node in level:
                reached[node] = (reached.get(node, (steps,))[0], steps)
        for node, (least, most) in reached.items():
            if node != start:
                found[node, start] = (least, most if most < len(nodes) else None)
        found[start, start] = (0, 0)
    return found


@pytest.mark.parametrize("edges", [
    [(1, 2), (1, 3), (2, 4), (3, 4), (1, 4), (4, 5)],  # a diamond with a short cut
    [(1, 2), (2, 3), (3, 4), (4, 2), (4, 5), (6, 5), (6, 7), (1, 5)],  # a cycle in the middle
    [(1, 2), (2, 1), (3, 1), (2, 4), (4, 5), (5, 4), (6, 7)]])
def test_ancestors_equal_brute_force(spark, edges):
    nodes = range(1, 9)
    rows = [(a, b, "Is a", D, None) if i % 2 else (b, a, "Subsumes", D, None) for i, (a, b) in enumerate(edges)]
    rows += rows[:2] + [(8, 1, "Is a", D, "D"), (8, 1, "Maps to", D, None), (8, 8, "Is a", D, None), (8, 99, "Is a", D, None)]
    concept, relationship = vocab(spark, [(n, "Condition", "SNOMED", "Finding", str(n), None) for n in nodes], rows)
    found = {(r[0], r[1]): (r[2], r[3]) for r in concept_ancestor(concept, relationship).collect()}
    assert found == chains(edges, nodes)
