"""Concept maps from the shared vocabulary.

A *source map* lists each concept of a clinical domain by code, with the site code type of
its vocabulary. A *standard map* follows ``Maps to`` edges from a source concept to targets
in the same domain. The vocabulary is shared by all partners and is small next to the
facts; maps are built once and joined to every partner's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions.valuesets import recode
from harmonia.operators.keys import resolve_optional

CLINICAL_DOMAINS = ("Condition", "Drug", "Measurement", "Observation", "Procedure")
ROUTED_DOMAINS = ("Condition", "Procedure", "Measurement", "Observation")
SPECIALTY_CLASS = "Physician Specialty"


def source_concept_map(concept: DataFrame) -> DataFrame:
    """(domain_id, concept_code, code_type, source_concept_id, invalid_reason) for every concept
    of the five clinical domains, invalid ones included; unlisted vocabularies get 'NI'."""
    return concept.where(F.col("domain_id").isin(*CLINICAL_DOMAINS)).select(
        "domain_id",
        "concept_code",
        F.coalesce(recode("vocabulary_id", "pcornet_code_type"), F.lit("NI")).alias("code_type"),
        F.col("concept_id").cast("int").alias("source_concept_id"),
        "invalid_reason",
    )


def _domain(source_map: DataFrame, domain: str) -> DataFrame:
    return source_map.where(F.col("domain_id") == domain).drop("domain_id")


def _in_domain_edges(s: DataFrame, relationship: DataFrame) -> DataFrame:
    """``Maps to`` edges whose target is a concept of the same domain, with the target."""
    targets = s.select(F.col("source_concept_id").alias("concept_id_2"),
                       F.col("invalid_reason").alias("target_invalid_reason")).distinct()
    edges = relationship.where(F.col("relationship_id") == "Maps to").select(
        F.col("concept_id_1").cast("int").alias("concept_id_1"),
        F.col("concept_id_2").cast("int").alias("concept_id_2"),
        "valid_start_date",
        F.col("invalid_reason").alias("edge_invalid_reason"),
    )
    return edges.join(targets, "concept_id_2", "inner")


def standard_concept_map(source_map: DataFrame, relationship: DataFrame, domain: str,
                         validity: str = "edge") -> DataFrame:
    """Every (source concept, edge, target) of one domain: drug, measurement, observation and
    procedure maps. ``validity`` picks whose invalid_reason is carried: 'edge' or 'target'.

    Columns: concept_code, code_type, concept_id, invalid_reason.
    """
    s = _domain(source_map, domain)
    edges = _in_domain_edges(s, relationship)
    joined = s.join(edges, s["source_concept_id"] == edges["concept_id_1"], "inner")
    reason = F.col("edge_invalid_reason") if validity == "edge" else F.col("target_invalid_reason")
    return joined.select("concept_code", "code_type", F.col("concept_id_2").alias("concept_id"),
                         reason.alias("invalid_reason"))


def condition_standard_map(source_map: DataFrame, relationship: DataFrame) -> DataFrame:
    """Condition codes to their standard concept through each concept's latest edges.

    Of a concept's ``Maps to`` edges only those with the greatest start date count (ties kept), whatever
    their target, so a newer edge out of the domain hides an older one within it. A source concept
    without edges, or whose edge leaves the domain, is kept with a NULL target. One row per (code, code
    type, target's invalid_reason) with the greatest target id compared as text.
    """
    s = _domain(source_map, "Condition")
    edges = relationship.where(F.col("relationship_id") == "Maps to").select(
        F.col("concept_id_1").cast("int").alias("concept_id_1"), F.col("concept_id_2").cast("int").alias("concept_id_2"),
        F.rank().over(Window.partitionBy("concept_id_1").orderBy(F.col("valid_start_date").desc())).alias("_rank"))
    targets = s.select(F.col("source_concept_id").alias("concept_id_2"), F.col("source_concept_id").alias("_target"),
                       F.col("invalid_reason").alias("target_invalid_reason")).distinct()
    latest = edges.where("_rank = 1").join(targets, "concept_id_2", "left")
    joined = s.join(latest, s["source_concept_id"] == latest["concept_id_1"], "left")
    grouped = joined.groupBy("concept_code", "code_type", F.col("target_invalid_reason").alias("invalid_reason")).agg(
        F.max(F.col("_target").cast("string")).alias("_max_text"))
    return grouped.select("concept_code", "code_type", "invalid_reason", F.col("_max_text").cast("int").alias("concept_id"))


def standard_map_for(source_map: DataFrame, relationship: DataFrame, domain: str) -> DataFrame:
    """The standard map of ``domain`` with columns concept_code, code_type, concept_id, invalid_reason."""
    if domain == "Condition":
        return condition_standard_map(source_map, relationship).select(
            "concept_code", "code_type", "concept_id", "invalid_reason")
    validity = "target" if domain == "Procedure" else "edge"
    return standard_concept_map(source_map, relationship, domain, validity)


def specialty_source_map(concept: DataFrame) -> DataFrame:
    return concept.where(F.col("concept_class_id") == SPECIALTY_CLASS).select(
        "concept_code", F.col("concept_id").cast("int").alias("specialty_source_concept_id"))


def specialty_standard_map(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Codes to the physician-specialty concepts their ``Maps to`` edges reach."""
    specialties = concept.where(F.col("concept_class_id") == SPECIALTY_CLASS).select(
        F.col("concept_id").alias("concept_id_2"))
    edges = relationship.where(F.col("relationship_id") == "Maps to").select("concept_id_1", "concept_id_2")
    edges = edges.join(specialties, "concept_id_2", "left_semi")
    c1 = concept.select(F.col("concept_id").alias("concept_id_1"), "concept_code")
    return c1.join(edges, "concept_id_1", "inner").select(
        "concept_code", F.col("concept_id_2").cast("int").alias("specialty_concept_id"))


def unit_concepts_from_vocabulary(concept: DataFrame) -> DataFrame:
    """Unit text to unit concept from the vocabulary's UCUM concepts (exact case).

    Extends the built-in list of common lab units; a code listed twice keeps its least id.
    """
    units = concept.where((F.col("vocabulary_id") == "UCUM") & (F.col("domain_id") == "Unit"))
    return units.groupBy(F.col("concept_code").alias("unit_source_value")).agg(
        F.min(F.col("concept_id").cast("int")).alias("vocabulary_unit_concept_id"))


def with_vocabulary_units(events: DataFrame, unit_concepts: DataFrame) -> DataFrame:
    """Fill ``unit_concept_id`` from the vocabulary where the built-in list has no entry."""
    joined = events.join(unit_concepts, "unit_source_value", "left")
    filled = F.coalesce(F.col("unit_concept_id"), F.col("vocabulary_unit_concept_id"))
    return joined.withColumn("unit_concept_id", filled).drop("vocabulary_unit_concept_id").select(*events.columns)


def with_site_units(events: DataFrame, site_units: DataFrame) -> DataFrame:
    """Set ``unit_concept_id`` from the sites' own unit tables, which go before every shared list.

    ``site_units`` has partner, unit_source_value (exact case) and unit_concept_id. A unit listed twice
    keeps its least id; a NULL unit or id changes nothing.
    """
    listed = (site_units.where(F.col("unit_source_value").isNotNull()).groupBy("partner", "unit_source_value")
              .agg(F.min(F.col("unit_concept_id").cast("int")).alias("unit_concept_id")))
    joined = resolve_optional(events, listed, "unit_source_value", "unit_source_value", "unit_concept_id", "__site_unit")
    return joined.withColumn("unit_concept_id", F.coalesce("__site_unit", "unit_concept_id")).select(*events.columns)
