"""Reference SQL (DuckDB) for the supplementary tables."""

from __future__ import annotations

from harmonia.operators import crosswalks_sql as X
from harmonia.operators.entities_sql import ADDRESS_LOCATIONS_SQL
from harmonia.operators.supplementary import PASS_THROUGH

RUN_TS = "CAST(current_date AS TIMESTAMP)"


def _supp(table: str, columns: str, joins: str, ids: str, mapped_from: str) -> str:
    cols = ", ".join(f"f.{c}" for c in PASS_THROUGH[columns])
    return f"""
SELECT f.partner, {ids}, {cols}, {RUN_TS} AS updated, f.SOURCE AS source, '{mapped_from}' AS mapped_from
FROM {table} f {joins}
"""


_PERSON = f"JOIN ({X.IDS_PERSON_SQL}) p ON p.partner = f.partner AND p.PATID = f.PATID"


def _own(sql: str, key: str) -> str:
    return f"JOIN ({sql}) o ON o.partner = f.partner AND o.{key} = f.{key}"


DEMOGRAPHIC_SUPPLEMENTARY_SQL = _supp("demographic", "demographic", _PERSON, "p.person_id", "DEMOGRAPHIC")
ENCOUNTER_SUPPLEMENTARY_SQL = _supp("encounter", "encounter", _PERSON + " " + _own(X.IDS_VISIT_SQL, "ENCOUNTERID"),
                                    "o.visit_occurrence_id, p.person_id", "ENCOUNTER")
DIAGNOSIS_SUPPLEMENTARY_SQL = _supp("diagnosis", "diagnosis", _PERSON + " " + _own(X.IDS_DIAGNOSIS_SQL, "DIAGNOSISID"),
                                    "o.omop_id AS diagnosis_supplentary_id, p.person_id", "DIAGNOSIS")
PROCEDURES_SUPPLEMENTARY_SQL = _supp("procedure_records", "procedure_records",
                                     _PERSON + " " + _own(X.IDS_PROCEDURES_SQL, "PROCEDURESID"),
                                     "o.omop_id AS procedures_supplementary_id, p.person_id", "PROCEDURES")
LAB_RESULT_CM_SUPPLEMENTARY_SQL = _supp("lab_result_cm", "lab_result_cm",
                                        _PERSON + " " + _own(X.IDS_LAB_RESULT_SQL, "LAB_RESULT_CM_ID"),
                                        "o.omop_id AS Lab_result_cm_supplementary_id, p.person_id", "LAB_RESULT_CM")
PRESCRIBING_SUPPLEMENTARY_SQL = _supp("prescribing", "prescribing",
                                      _PERSON + " " + _own(X.IDS_PRESCRIBING_SQL, "PRESCRIBINGID"),
                                      "o.omop_id AS prescribing_supplementary_id, p.person_id", "PRESCRIBING")
PROVIDER_SUPPLEMENTARY_SQL = _supp("provider", "provider", _own(X.IDS_PROVIDER_SQL, "PROVIDERID"),
                                   "o.provider_id", "PROVIDER")
VITAL_SUPPLEMENTARY_SQL = _supp(
    "vital", "vital",
    _PERSON + f" LEFT JOIN ({X.IDS_VITAL_SQL}) o ON o.partner = f.partner AND o.VITALID = f.VITALID",
    "o.omop_id AS vital_supplementary_id, p.person_id", "VITAL")
LDS_ADDRESS_HISTORY_SUPPLEMENTARY_SQL = _supp(
    "lds_address_history", "lds_address_history",
    _PERSON + " " + _own(X.IDS_ADDRESS_SQL, "ADDRESSID")
    + f" LEFT JOIN ({ADDRESS_LOCATIONS_SQL}) l ON l.partner = f.partner AND l.zip = f.ADDRESS_ZIP5",
    "o.address_id, p.person_id, l.location_id", "lds_address_history")

DEATH_CAUSE_SUPPLEMENTARY_SQL = _supp(
    "death_cause", "death_cause",
    _PERSON + f""" JOIN ({X.IDS_DEATH_CAUSE_SQL}) o ON o.partner = f.partner
    AND o.PATID IS NOT DISTINCT FROM f.PATID AND o.DEATH_CAUSE IS NOT DISTINCT FROM f.DEATH_CAUSE
    AND o.DEATH_CAUSE_CODE IS NOT DISTINCT FROM f.DEATH_CAUSE_CODE
    AND o.DEATH_CAUSE_TYPE IS NOT DISTINCT FROM f.DEATH_CAUSE_TYPE
    AND o.DEATH_CAUSE_SOURCE IS NOT DISTINCT FROM f.DEATH_CAUSE_SOURCE""",
    "o.omop_id AS death_cause_supplementary_id, p.person_id", "DEATH_CAUSE")
