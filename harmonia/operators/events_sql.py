"""Reference SQL (DuckDB) for the staged common events, over views named after the source tables."""

from __future__ import annotations

from harmonia.functions.sql_fragments import (collapse_sql, date_sql, datetime_sql, midnight_sql, number_sql,
                                              recode_sql, time_sql)
from harmonia.operators import crosswalks_sql as X
from harmonia.schemas import COMMON_EVENT, parse_columns

RUN_TS = "CAST(current_date AS TIMESTAMP)"
EVENT_COLUMNS = parse_columns(COMMON_EVENT)
_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "date": "DATE",
              "timestamp_ntz": "TIMESTAMP", "string": "VARCHAR"}


def _select(values: dict[str, str]) -> str:
    cols = ["f.partner AS partner"]
    for name, dtype in EVENT_COLUMNS:
        expr = values.get(name, "NULL")
        cols.append(f"CAST({expr} AS {_SQL_TYPES[dtype]}) AS {name}")
    return ",\n       ".join(cols)


def _span(start: str, end: str, start_time: str | None = None, end_time: str | None = None) -> dict[str, str]:
    out = {
        "event_start_date": date_sql(f"f.{start}"),
        "event_start_datetime": datetime_sql(f"f.{start}", f"f.{start_time}") if start_time else midnight_sql(f"f.{start}"),
        "event_end_date": date_sql(f"f.{end}"),
        "event_end_datetime": datetime_sql(f"f.{end}", f"f.{end_time}") if end_time else midnight_sql(f"f.{end}"),
    }
    if start_time:
        out["event_start_time"] = time_sql(f"f.{start_time}")
        out["event_end_time"] = time_sql(f"f.{end_time}")
    return out


def _lineage(mapped_from: str) -> dict[str, str]:
    return {"updated": RUN_TS, "source": "f.SOURCE", "mapped_from": mapped_from}


def _joins(own_sql: str, own_key: str, provider_key: str | None = None, visit: bool = True) -> str:
    out = f"""
JOIN ({X.IDS_PERSON_SQL}) p ON p.partner = f.partner AND p.PATID = f.PATID
JOIN ({own_sql}) o ON o.partner = f.partner AND o.{own_key} = f.{own_key}"""
    if visit:
        out += f"""
LEFT JOIN ({X.IDS_VISIT_SQL}) v ON v.partner = f.partner AND v.ENCOUNTERID = f.ENCOUNTERID"""
    if provider_key:
        out += f"""
LEFT JOIN ({X.IDS_PROVIDER_SQL}) pv ON pv.partner = f.partner AND pv.PROVIDERID = f.{provider_key}"""
    return out


_IDS = {"common_id": "o.omop_id", "person_id": "p.person_id", "visit_occurrence_id": "v.visit_occurrence_id"}

EVENTS_LAB_RESULT_SQL = f"""
SELECT {_select({
    **_IDS,
    **_span('RESULT_DATE', 'RESULT_DATE', 'RESULT_TIME', 'RESULT_TIME'),
    'common_data_type_concept_id': recode_sql('f.LAB_RESULT_SOURCE', 'lab_result_source_to_type'),
    'common_data_type_source_value': 'f.LAB_RESULT_SOURCE',
    'common_data_source_value': 'f.LAB_LOINC',
    'pcornet_code_type': "'LC'",
    'value_as_number': number_sql('f.RESULT_NUM'),
    'value_as_concept_id': recode_sql('f.RESULT_QUAL', 'result_qual_to_value_as'),
    'unit_concept_id': recode_sql('f.RESULT_UNIT', 'result_unit_to_unit'),
    'unit_source_value': 'f.RESULT_UNIT',
    'operator_concept_id': recode_sql('f.RESULT_MODIFIER', 'operator'),
    'operator_source_value': 'f.RESULT_MODIFIER',
    'range_low': 'f.NORM_RANGE_LOW',
    'range_high': 'f.NORM_RANGE_HIGH',
    'value_source_value': "f.RESULT_NUM || ' - ' || f.RESULT_QUAL",
    **_lineage("'LAB_RESULT_CM'"),
})}
FROM lab_result_cm f {_joins(X.IDS_LAB_RESULT_SQL, 'LAB_RESULT_CM_ID')}
"""

EVENTS_LAB_PROCEDURE_SQL = f"""
SELECT {_select({
    **_IDS,
    **_span('LAB_ORDER_DATE', 'LAB_ORDER_DATE'),
    'common_data_type_concept_id': recode_sql('f.LAB_RESULT_SOURCE', 'lab_result_source_to_type'),
    'common_data_type_source_value': 'f.LAB_RESULT_SOURCE',
    'common_data_source_value': 'f.LAB_PX',
    'pcornet_code_type': f"coalesce({collapse_sql('f.LAB_PX_TYPE')}, 'NI')",
    'operator_concept_id': recode_sql('f.RESULT_MODIFIER', 'operator'),
    'qualifier_concept_id': '44814650',
    'qualifier_source_value': "'No Information'",
    **_lineage("'LAB_RESULT_CM_PX'"),
})}
FROM lab_result_cm f {_joins(X.IDS_LAB_PROCEDURE_SQL, 'LAB_RESULT_CM_ID')}
WHERE f.LAB_PX IS NOT NULL
"""

_PX_TYPE = """(CASE f.PX_SOURCE WHEN 'OD' THEN 32817 WHEN 'CL' THEN 32810 WHEN 'DR' THEN 45754907
  WHEN 'BI' THEN (CASE WHEN f.PPX = 'P' THEN 44786630 WHEN f.PPX = 'S' THEN 44786631
                       WHEN f.PPX IS NULL OR f.PPX IN ('NI', 'UN', 'OT') THEN 32821 ELSE 0 END)
  ELSE 0 END)"""

EVENTS_PROCEDURE_SQL = f"""
SELECT {_select({
    **_IDS,
    'provider_id': 'pv.provider_id',
    **_span('PX_DATE', 'PX_DATE'),
    'common_data_type_concept_id': _PX_TYPE,
    'common_data_type_source_value': 'f.PX_SOURCE',
    'common_data_source_value': 'f.PX',
    'pcornet_code_type': collapse_sql('f.PX_TYPE'),
    **_lineage("'PROCEDURES'"),
})}
FROM procedure_records f {_joins(X.IDS_PROCEDURES_SQL, 'PROCEDURESID', 'PROVIDERID')}
"""

EVENTS_DIAGNOSIS_SQL = f"""
SELECT {_select({
    **_IDS,
    'provider_id': 'pv.provider_id',
    **_span('ADMIT_DATE', 'DX_DATE'),
    'common_data_type_concept_id': recode_sql('f.DX_ORIGIN', 'diagnosis_type'),
    'common_data_type_source_value': 'f.DX_ORIGIN',
    'common_data_status_concept_id': recode_sql('f.DX_SOURCE', 'diagnosis_status'),
    'common_data_status_source_value': 'f.DX_SOURCE',
    'common_data_source_value': 'f.DX',
    'pcornet_code_type': collapse_sql('f.DX_TYPE'),
    **_lineage("'DIAGNOSIS'"),
})}
FROM diagnosis f {_joins(X.IDS_DIAGNOSIS_SQL, 'DIAGNOSISID', 'PROVIDERID')}
"""

_VITAL_ROWS = " UNION ALL ".join(
    f"SELECT *, '{name}' AS data_type, {col} AS raw_value FROM vital WHERE " + (
        f"(regexp_full_match(trim({col}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND TRY_CAST(trim({col}) AS DOUBLE) <> 0)" if numeric
        else f"({col} IS NOT NULL AND {col} NOT IN ('NI', 'UN', 'OT'))")
    for name, col, numeric in (
        ("WT", "WT", True), ("HT", "HT", True), ("BMI", "ORIGINAL_BMI", True), ("DIASTOLIC", "DIASTOLIC", True),
        ("SYSTOLIC", "SYSTOLIC", True), ("SMOKING", "SMOKING", False), ("TOBACCO", "TOBACCO", False),
        ("TOBACCO_TYPE", "TOBACCO_TYPE", False)))

_NUMERIC = "f.data_type IN ('WT', 'HT', 'BMI', 'DIASTOLIC', 'SYSTOLIC')"

EVENTS_VITAL_SQL = f"""
SELECT {_select({
    **_IDS,
    **_span('MEASURE_DATE', 'MEASURE_DATE', 'MEASURE_TIME', 'MEASURE_TIME'),
    'common_data_type_concept_id': recode_sql('f.VITAL_SOURCE', 'vital_source_to_type'),
    'common_data_type_source_value': 'f.VITAL_SOURCE',
    'common_data_source_value': f"""CASE f.data_type WHEN 'WT' THEN '29463-7' WHEN 'HT' THEN '8302-2'
        WHEN 'BMI' THEN '39156-5' WHEN 'SMOKING' THEN '63638-1' WHEN 'TOBACCO' THEN '229819007'
        WHEN 'TOBACCO_TYPE' THEN '229819007'
        WHEN 'DIASTOLIC' THEN {recode_sql('f.BP_POSITION', 'bp_position_diastolic_to_pb_code')}
        WHEN 'SYSTOLIC' THEN {recode_sql('f.BP_POSITION', 'bp_position_systolic_to_pb_code')} END""",
    'pcornet_code_type': f"""CASE WHEN f.data_type IN ('WT', 'HT', 'BMI', 'SMOKING') THEN 'LC'
        WHEN f.data_type IN ('TOBACCO', 'TOBACCO_TYPE') THEN 'SM'
        ELSE {recode_sql('f.BP_POSITION', 'bp_position_to_pb_code_type')} END""",
    'value_as_number': f"CASE WHEN {_NUMERIC} THEN {number_sql('f.raw_value')} END",
    'operator_concept_id': f"CASE WHEN {_NUMERIC} THEN 4172703 END",
    'operator_source_value': f"CASE WHEN {_NUMERIC} THEN '=' END",
    'value_as_concept_id': f"""CASE f.data_type
        WHEN 'SMOKING' THEN {recode_sql('f.raw_value', 'smoking_to_smoking')}
        WHEN 'TOBACCO' THEN {recode_sql('f.raw_value', 'tobacco_to_tobacco')}
        WHEN 'TOBACCO_TYPE' THEN {recode_sql('f.raw_value', 'tobacco_type_to_tobacco_type')} END""",
    'value_as_string': f"""CASE f.data_type
        WHEN 'SMOKING' THEN {recode_sql('f.raw_value', 'smoking_to_smoking_text')}
        WHEN 'TOBACCO' THEN {recode_sql('f.raw_value', 'tobacco_to_tobacco_text')}
        WHEN 'TOBACCO_TYPE' THEN {recode_sql('f.raw_value', 'tobacco_type_to_tobacco_type_text')} END""",
    'unit_concept_id': """CASE f.data_type WHEN 'WT' THEN 8739 WHEN 'HT' THEN 9330 WHEN 'BMI' THEN 9531
        WHEN 'DIASTOLIC' THEN 8876 WHEN 'SYSTOLIC' THEN 8876 END""",
    'unit_source_value': """CASE f.data_type WHEN 'WT' THEN '[lb_us]' WHEN 'HT' THEN 'inches'
        WHEN 'BMI' THEN 'kg/m2' WHEN 'DIASTOLIC' THEN 'mmHg' WHEN 'SYSTOLIC' THEN 'mmHg' END""",
    'value_source_value': 'f.raw_value',
    **_lineage("'VITAL_' || f.data_type"),
})}
FROM ({_VITAL_ROWS}) f
JOIN ({X.IDS_PERSON_SQL}) p ON p.partner = f.partner AND p.PATID = f.PATID
JOIN ({X.IDS_VITAL_SQL}) o ON o.partner = f.partner AND o.VITALID = f.VITALID AND o.data_type = f.data_type
LEFT JOIN ({X.IDS_VISIT_SQL}) v ON v.partner = f.partner AND v.ENCOUNTERID = f.ENCOUNTERID
"""

EVENTS_DEATH_CAUSE_SQL = f"""
SELECT {_select({
    'common_id': 'o.omop_id', 'person_id': 'p.person_id',
    'event_start_date': "DATE '1900-01-01'", 'event_end_date': "DATE '1900-01-01'",
    'event_start_datetime': "TIMESTAMP '1900-01-01 00:00:00'",
    'event_end_datetime': "TIMESTAMP '1900-01-01 00:00:00'",
    'common_data_type_concept_id': recode_sql('f.DEATH_CAUSE_TYPE', 'death_cause_type'),
    'common_data_type_source_value': 'f.DEATH_CAUSE_TYPE',
    'common_data_status_concept_id': '4230359',
    'common_data_status_source_value': "'Final diagnosis (discharge)'",
    'common_data_source_value': 'f.DEATH_CAUSE',
    'pcornet_code_type': collapse_sql('f.DEATH_CAUSE_CODE'),
    **_lineage("'DEATH_CAUSE'"),
})}
FROM death_cause f
JOIN ({X.IDS_PERSON_SQL}) p ON p.partner = f.partner AND p.PATID = f.PATID
JOIN ({X.IDS_DEATH_CAUSE_SQL}) o
  ON o.partner = f.partner AND o.PATID IS NOT DISTINCT FROM f.PATID
 AND o.DEATH_CAUSE IS NOT DISTINCT FROM f.DEATH_CAUSE AND o.DEATH_CAUSE_CODE IS NOT DISTINCT FROM f.DEATH_CAUSE_CODE
 AND o.DEATH_CAUSE_TYPE IS NOT DISTINCT FROM f.DEATH_CAUSE_TYPE
 AND o.DEATH_CAUSE_SOURCE IS NOT DISTINCT FROM f.DEATH_CAUSE_SOURCE
"""

ALL_EVENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({s})" for s in (EVENTS_LAB_RESULT_SQL, EVENTS_LAB_PROCEDURE_SQL, EVENTS_PROCEDURE_SQL,
                                      EVENTS_DIAGNOSIS_SQL, EVENTS_VITAL_SQL))
