"""Reference SQL (DuckDB) for the concept maps, over the ``concept`` and ``concept_relationship`` views."""

from __future__ import annotations

from harmonia.functions.sql_fragments import recode_sql

SOURCE_CONCEPT_MAP_SQL = f"""
SELECT domain_id, concept_code,
       coalesce({recode_sql('vocabulary_id', 'pcornet_code_type')}, 'NI') AS code_type,
       CAST(concept_id AS INTEGER) AS source_concept_id, invalid_reason
FROM concept
WHERE domain_id IN ('Condition', 'Drug', 'Measurement', 'Observation', 'Procedure')
"""


def _standard(domain: str, reason: str) -> str:
    return f"""
WITH s AS (SELECT * FROM ({SOURCE_CONCEPT_MAP_SQL}) WHERE domain_id = '{domain}')
SELECT s.concept_code, s.code_type, t.source_concept_id AS concept_id, {reason} AS invalid_reason
FROM s
JOIN concept_relationship r ON r.concept_id_1 = s.source_concept_id AND r.relationship_id = 'Maps to'
JOIN s t ON t.source_concept_id = r.concept_id_2
"""


DRUG_STANDARD_MAP_SQL = _standard("Drug", "r.invalid_reason")
MEASUREMENT_STANDARD_MAP_SQL = _standard("Measurement", "r.invalid_reason")
OBSERVATION_STANDARD_MAP_SQL = _standard("Observation", "r.invalid_reason")
PROCEDURE_STANDARD_MAP_SQL = _standard("Procedure", "t.invalid_reason")

CONDITION_STANDARD_MAP_SQL = f"""
WITH s AS (SELECT * FROM ({SOURCE_CONCEPT_MAP_SQL}) WHERE domain_id = 'Condition'),
e AS (SELECT * FROM concept_relationship WHERE relationship_id = 'Maps to'),
latest AS (SELECT e.concept_id_1, t.source_concept_id AS target, t.invalid_reason AS target_reason
           FROM e LEFT JOIN s t ON t.source_concept_id = e.concept_id_2
           WHERE e.valid_start_date = (SELECT max(valid_start_date) FROM e e2 WHERE e2.concept_id_1 = e.concept_id_1))
SELECT s.concept_code, s.code_type, latest.target_reason AS invalid_reason,
       CAST(max(CAST(latest.target AS VARCHAR)) AS INTEGER) AS concept_id
FROM s LEFT JOIN latest ON latest.concept_id_1 = s.source_concept_id
GROUP BY s.concept_code, s.code_type, latest.target_reason
"""

SPECIALTY_SOURCE_MAP_SQL = """
SELECT concept_code, CAST(concept_id AS INTEGER) AS specialty_source_concept_id
FROM concept WHERE concept_class_id = 'Physician Specialty'
"""

SPECIALTY_STANDARD_MAP_SQL = """
SELECT c.concept_code, CAST(r.concept_id_2 AS INTEGER) AS specialty_concept_id
FROM concept c
JOIN concept_relationship r ON r.concept_id_1 = c.concept_id AND r.relationship_id = 'Maps to'
WHERE r.concept_id_2 IN (SELECT concept_id FROM concept WHERE concept_class_id = 'Physician Specialty')
"""

ROUTING_MAP_SQL = f"""
WITH s AS ({SOURCE_CONCEPT_MAP_SQL}),
std AS (
    SELECT 'Condition' AS domain, concept_code, code_type, concept_id FROM ({CONDITION_STANDARD_MAP_SQL})
    UNION ALL SELECT 'Procedure', concept_code, code_type, concept_id FROM ({PROCEDURE_STANDARD_MAP_SQL})
    UNION ALL SELECT 'Measurement', concept_code, code_type, concept_id FROM ({MEASUREMENT_STANDARD_MAP_SQL})
    UNION ALL SELECT 'Observation', concept_code, code_type, concept_id FROM ({OBSERVATION_STANDARD_MAP_SQL}))
SELECT s.domain_id AS domain, s.concept_code, s.code_type, s.source_concept_id, std.concept_id
FROM s LEFT JOIN std ON std.domain = s.domain_id AND std.concept_code = s.concept_code
                     AND std.code_type = s.code_type
WHERE s.invalid_reason IS NULL AND s.domain_id IN ('Condition', 'Procedure', 'Measurement', 'Observation')
"""
