"""Reference SQL (DuckDB) for domain routing and the four clinical tables."""

from __future__ import annotations

from harmonia.operators.events_sql import (EVENTS_DEATH_CAUSE_SQL, EVENTS_DIAGNOSIS_SQL,
                                           EVENTS_LAB_PROCEDURE_SQL, EVENTS_LAB_RESULT_SQL, EVENTS_PROCEDURE_SQL,
                                           EVENTS_VITAL_SQL)
from harmonia.operators.vocabulary_sql import ROUTING_MAP_SQL

EVENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({s})" for s in (EVENTS_LAB_RESULT_SQL, EVENTS_LAB_PROCEDURE_SQL, EVENTS_PROCEDURE_SQL,
                                      EVENTS_DIAGNOSIS_SQL, EVENTS_VITAL_SQL, EVENTS_DEATH_CAUSE_SQL))

ROUTED_SQL = f"""
SELECT e.*, m.domain, m.source_concept_id AS routed_source_concept_id, m.concept_id AS routed_concept_id
FROM ({EVENTS_SQL}) e
JOIN ({ROUTING_MAP_SQL}) m ON m.concept_code = e.common_data_source_value AND m.code_type = e.pcornet_code_type
"""

CONDITION_OCCURRENCE_SQL = f"""
SELECT partner, common_id AS condition_occurrence_id, person_id, routed_concept_id AS condition_concept_id,
       event_start_date AS condition_start_date, event_start_datetime AS condition_start_datetime,
       event_end_date AS condition_end_date, event_end_datetime AS condition_end_datetime,
       common_data_type_concept_id AS condition_type_concept_id,
       common_data_status_concept_id AS condition_status_concept_id, stop_reason, provider_id,
       visit_occurrence_id, visit_detail_id, common_data_source_value AS condition_source_value,
       routed_source_concept_id AS condition_source_concept_id,
       common_data_status_source_value AS condition_status_source_value, updated, source, mapped_from
FROM ({ROUTED_SQL}) WHERE domain = 'Condition'
"""

PROCEDURE_OCCURRENCE_SQL = f"""
SELECT partner, common_id AS procedure_occurrence_id, person_id, routed_concept_id AS procedure_concept_id,
       event_start_date AS procedure_date, event_start_datetime AS procedure_datetime,
       common_data_type_concept_id AS procedure_type_concept_id, qualifier_concept_id AS modifier_concept_id,
       quantity, provider_id, visit_occurrence_id, visit_detail_id,
       common_data_source_value AS procedure_source_value, routed_source_concept_id AS procedure_source_concept_id,
       qualifier_source_value AS modifier_source_value, updated, source, mapped_from
FROM ({ROUTED_SQL}) WHERE domain = 'Procedure'
"""

MEASUREMENT_SQL = f"""
SELECT partner, common_id AS measurement_id, person_id, routed_concept_id AS measurement_concept_id,
       event_start_date AS measurement_date, event_start_datetime AS measurement_datetime,
       event_start_time AS measurement_time, common_data_type_concept_id AS measurement_type_concept_id,
       operator_concept_id, value_as_number, value_as_concept_id, unit_concept_id, range_low, range_high,
       provider_id, visit_occurrence_id, visit_detail_id, common_data_source_value AS measurement_source_value,
       routed_source_concept_id AS measurement_source_concept_id, unit_source_value, value_source_value,
       updated, source, mapped_from
FROM ({ROUTED_SQL}) WHERE domain = 'Measurement'
"""

OBSERVATION_SQL = f"""
SELECT partner, common_id AS observation_id, person_id, routed_concept_id AS observation_concept_id,
       event_start_date AS observation_date, event_start_datetime AS observation_datetime,
       common_data_type_concept_id AS observation_type_concept_id, value_as_number, value_as_string,
       value_as_concept_id, qualifier_concept_id, unit_concept_id, provider_id, visit_occurrence_id,
       visit_detail_id, common_data_source_value AS observation_source_value,
       routed_source_concept_id AS observation_source_concept_id, unit_source_value, qualifier_source_value,
       value_as_concept_id AS value_source_concept_id, value_source_value,
       CAST(NULL AS BIGINT) AS questionnaire_response_id, updated, source, mapped_from
FROM ({ROUTED_SQL}) WHERE domain = 'Observation'
"""

CONDITION_COUNTS_BY_PARTNER_SQL = f"""
SELECT partner, condition_concept_id, count(DISTINCT person_id) AS patients, count(*) AS occurrences
FROM ({CONDITION_OCCURRENCE_SQL}) GROUP BY partner, condition_concept_id
"""

ROUTING_SUMMARY_SQL = f"""
SELECT mapped_from, domain, count(*) AS rows, count(DISTINCT person_id) AS patients
FROM ({ROUTED_SQL}) GROUP BY mapped_from, domain
"""

MEASUREMENT_VALUE_PROFILE_SQL = f"""
SELECT partner, measurement_concept_id, unit_source_value, count(*) AS rows, count(value_as_number) AS numeric_rows,
       min(value_as_number) AS min_value, max(value_as_number) AS max_value, avg(value_as_number) AS mean_value
FROM ({MEASUREMENT_SQL}) GROUP BY partner, measurement_concept_id, unit_source_value
"""
