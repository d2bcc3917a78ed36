"""Every concept with everything above it: the closure of the vocabulary's hierarchy.

Shortest distances come from a search by levels: each round adds the parents of the pairs found last
and keeps the new ones, so it ends after as many rounds as the longest shortest chain, also where the
hierarchy has cycles. Longest chains are walked one edge a round over the concepts that lie on no
cycle; a pair whose chains can pass through a cycle has no longest one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.plans.storage import stored


def parent_edges(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Distinct (child, parent) of valid 'Is a' and 'Subsumes' rows between two different known concepts."""
    up = F.col("relationship_id") == "Is a"
    rows = relationship.where(F.col("invalid_reason").isNull() & F.col("relationship_id").isin("Is a", "Subsumes"))
    edges = rows.select(F.when(up, F.col("concept_id_1")).otherwise(F.col("concept_id_2")).alias("child"),
                        F.when(up, F.col("concept_id_2")).otherwise(F.col("concept_id_1")).alias("parent")).where("child != parent").distinct()
    for end in ("child", "parent"):
        edges = edges.join(concept.select(F.col("concept_id").alias(end)), end, "left_semi")
    return edges.select("child", "parent")


def shortest_chains(edges: DataFrame) -> DataFrame:
    """(below, above, least) for every pair that a chain of one or more edges joins, also from a concept to itself."""
    rounds = [stored(edges.select(F.col("child").alias("below"), F.col("parent").alias("above"), F.lit(1).alias("least")), "ancestors")]
    while not rounds[-1].isEmpty():
        known = reduce(DataFrame.union, rounds).select("below", "above")
        further = rounds[-1].join(edges.select(F.col("child").alias("above"), "parent"), "above").select("below", F.col("parent").alias("above"))
        rounds.append(stored(further.distinct().join(known, ["below", "above"], "left_anti").withColumn("least", F.lit(len(rounds) + 1)), "ancestors"))
    return reduce(DataFrame.union, rounds)


def longest_chains(edges: DataFrame) -> DataFrame:
    """(below, above, most) for every pair joined by a chain; the edges must have no cycle."""
    walks = [stored(edges.select(F.col("child").alias("below"), F.col("parent").alias("above"), F.lit(1).alias("most")), "ancestors")]
    while not walks[-1].isEmpty():
        further = walks[-1].join(edges.select(F.col("child").alias("above"), "parent"), "above").select("below", F.col("parent").alias("above"))
        walks.append(stored(further.distinct().withColumn("most", F.lit(len(walks) + 1)), "ancestors"))
    return reduce(DataFrame.union, walks).groupBy("below", "above").agg(F.max("most").alias("most"))


def concept_ancestor(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """(ancestor_concept_id, descendant_concept_id, min_levels_of_separation, max_levels_of_separation).

    Every concept is its own ancestor at distance 0. The greatest distance is NULL for a pair whose
    chains can go round a cycle. Repeated edges count once.
    """
    edges = stored(parent_edges(concept, relationship), "concept-edges")
    pairs = shortest_chains(edges)
    on_cycle = pairs.where("below = above").select(F.col("below").alias("on"))
    straight = edges.join(on_cycle, F.col("child") == F.col("on"), "left_anti").join(on_cycle, F.col("parent") == F.col("on"), "left_anti")
    # One concept stands for each cycle: the least of those that reach each other.
    both_ways = pairs.join(pairs.select(F.col("above").alias("below"), F.col("below").alias("above")), ["below", "above"], "left_semi")
    one_each = both_ways.groupBy("below").agg(F.min("above").alias("on")).where("below = on").select("on")
    below = pairs.join(one_each, F.col("above") == F.col("on")).select("below", "on").union(one_each.select("on", "on"))
    above = pairs.join(one_each, F.col("below") == F.col("on")).select("on", "above").union(one_each.select("on", "on"))
    round_a_cycle = below.join(above, "on").select("below", "above").distinct().withColumn("cyclic", F.lit(True))
    found = (pairs.where("below != above").join(longest_chains(straight), ["below", "above"], "left").join(round_a_cycle, ["below", "above"], "left")
             .select("above", "below", "least", F.when(F.col("cyclic").isNull(), F.col("most")).alias("most")))
    own = concept.select(F.col("concept_id").alias("above"), F.col("concept_id").alias("below"), F.lit(0).alias("least"), F.lit(0).alias("most"))
    return found.union(own).select(F.col("above").cast("int").alias("ancestor_concept_id"), F.col("below").cast("int").alias("descendant_concept_id"),
                                   F.col("least").alias("min_levels_of_separation"), F.col("most").alias("max_levels_of_separation"))
