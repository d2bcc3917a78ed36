"""Domain routing: every common event lands in the table named by its code's domain.

All events are joined once to the routing map on (code, code type); the result carries a
``domain`` column, so the four target tables are filters of one routed set and one source
table can feed several domains. The routing map derives from the vocabulary only, so it is
small next to the events; Spark picks the join method from its size, with adaptive skew
handling for hot codes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions.codes import collapse_null_flavors
from harmonia.schemas import TARGETS, conform

#: The codes that each source table's events are routed by: the code's column, and its type's column or fixed value.
CODE_COLUMNS = {
    "diagnosis": (("DX", "DX_TYPE", None),),
    "procedure_records": (("PX", "PX_TYPE", None),),
    "lab_result_cm": (("LAB_LOINC", None, "LC"), ("LAB_PX", "LAB_PX_TYPE", "NI")),
}
#: The domain of each routed table.
DOMAINS = {"condition_occurrence": "Condition", "procedure_occurrence": "Procedure", "measurement": "Measurement",
           "observation": "Observation"}


def union_events(events: list[DataFrame]) -> DataFrame:
    out = events[0]
    for e in events[1:]:
        out = out.unionByName(e, allowMissingColumns=True)
    return out


def route_events(events: DataFrame, routing: DataFrame) -> DataFrame:
    """Events times their (domain, source concept, standard concept) rows; unknown codes drop.

    Codes match exactly (no trimming); a NULL code or code type never matches.
    """
    m = routing.select(
        "domain",
        F.col("concept_code").alias("common_data_source_value"),
        F.col("code_type").alias("pcornet_code_type"),
        F.col("source_concept_id").alias("routed_source_concept_id"),
        F.col("concept_id").alias("routed_concept_id"),
    )
    return events.join(m, ["common_data_source_value", "pcornet_code_type"], "inner")


def with_routed_codes(facts: DataFrame, columns: tuple[tuple[str, str | None, str | None], ...], codes: DataFrame) -> DataFrame:
    """The facts that have a code in ``codes``, the distinct (concept_code, code_type) of a routing map.

    A fact's other codes become NULL. ``columns`` are those of :data:`CODE_COLUMNS`.
    """
    known = []
    for i, (code, type_column, default) in enumerate(columns):
        kind = F.lit(default) if type_column is None else collapse_null_flavors(type_column)
        kind = kind if default is None else F.coalesce(kind, F.lit(default))
        c = codes.select(F.col("concept_code").alias(f"_code{i}"), F.col("code_type").alias(f"_type{i}"))
        match = (F.col(code) == F.col(f"_code{i}")) & (kind == F.col(f"_type{i}"))
        if len(columns) == 1:
            return facts.join(c, match, "left_semi")
        facts = facts.join(c, match, "left").withColumn(code, F.col(f"_code{i}")).drop(f"_code{i}", f"_type{i}")
        known.append(F.col(code).isNotNull())
    return facts.where(reduce(Column.__or__, known))


def _carry() -> list:
    return [F.col("updated"), F.col("source"), F.col("mapped_from")]


def condition_occurrence(routed: DataFrame) -> DataFrame:
    r = routed.where(F.col("domain") == "Condition")
    out = r.select(
        "partner",
        F.col("common_id").alias("condition_occurrence_id"),
        "person_id",
        F.col("routed_concept_id").alias("condition_concept_id"),
        F.col("event_start_date").alias("condition_start_date"),
        F.col("event_start_datetime").alias("condition_start_datetime"),
        F.col("event_end_date").alias("condition_end_date"),
        F.col("event_end_datetime").alias("condition_end_datetime"),
        F.col("common_data_type_concept_id").alias("condition_type_concept_id"),
        F.col("common_data_status_concept_id").alias("condition_status_concept_id"),
        "stop_reason", "provider_id", "visit_occurrence_id", "visit_detail_id",
        F.col("common_data_source_value").alias("condition_source_value"),
        F.col("routed_source_concept_id").alias("condition_source_concept_id"),
        F.col("common_data_status_source_value").alias("condition_status_source_value"),
        *_carry(),
    )
    return conform(out, TARGETS["condition_occurrence"])


def procedure_occurrence(routed: DataFrame) -> DataFrame:
    r = routed.where(F.col("domain") == "Procedure")
    out = r.select(
        "partner",
        F.col("common_id").alias("procedure_occurrence_id"),
        "person_id",
        F.col("routed_concept_id").alias("procedure_concept_id"),
        F.col("event_start_date").alias("procedure_date"),
        F.col("event_start_datetime").alias("procedure_datetime"),
        F.col("common_data_type_concept_id").alias("procedure_type_concept_id"),
        F.col("qualifier_concept_id").alias("modifier_concept_id"),
        "quantity", "provider_id", "visit_occurrence_id", "visit_detail_id",
        F.col("common_data_source_value").alias("procedure_source_value"),
        F.col("routed_source_concept_id").alias("procedure_source_concept_id"),
        F.col("qualifier_source_value").alias("modifier_source_value"),
        *_carry(),
    )
    return conform(out, TARGETS["procedure_occurrence"])


def measurement(routed: DataFrame) -> DataFrame:
    r = routed.where(F.col("domain") == "Measurement")
    out = r.select(
        "partner",
        F.col("common_id").alias("measurement_id"),
        "person_id",
        F.col("routed_concept_id").alias("measurement_concept_id"),
        F.col("event_start_date").alias("measurement_date"),
        F.col("event_start_datetime").alias("measurement_datetime"),
        F.col("event_start_time").alias("measurement_time"),
        F.col("common_data_type_concept_id").alias("measurement_type_concept_id"),
        "operator_concept_id", "value_as_number", "value_as_concept_id", "unit_concept_id",
        "range_low", "range_high", "provider_id", "visit_occurrence_id", "visit_detail_id",
        F.col("common_data_source_value").alias("measurement_source_value"),
        F.col("routed_source_concept_id").alias("measurement_source_concept_id"),
        "unit_source_value", "value_source_value",
        *_carry(),
    )
    return conform(out, TARGETS["measurement"])


def observation(routed: DataFrame) -> DataFrame:
    r = routed.where(F.col("domain") == "Observation")
    out = r.select(
        "partner",
        F.col("common_id").alias("observation_id"),
        "person_id",
        F.col("routed_concept_id").alias("observation_concept_id"),
        F.col("event_start_date").alias("observation_date"),
        F.col("event_start_datetime").alias("observation_datetime"),
        F.col("common_data_type_concept_id").alias("observation_type_concept_id"),
        "value_as_number", "value_as_string", "value_as_concept_id", "qualifier_concept_id",
        "unit_concept_id", "provider_id", "visit_occurrence_id", "visit_detail_id",
        F.col("common_data_source_value").alias("observation_source_value"),
        F.col("routed_source_concept_id").alias("observation_source_concept_id"),
        "unit_source_value", "qualifier_source_value",
        F.col("value_as_concept_id").alias("value_source_concept_id"),
        "value_source_value",
        F.lit(None).cast("long").alias("questionnaire_response_id"),
        *_carry(),
    )
    return conform(out, TARGETS["observation"])


ROUTERS = {
    "condition_occurrence": condition_occurrence,
    "procedure_occurrence": procedure_occurrence,
    "measurement": measurement,
    "observation": observation,
}
