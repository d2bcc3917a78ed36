"""Reference SQL (DuckDB) for the extract helpers and the source-data reports."""

from __future__ import annotations

from harmonia.functions.sql_fragments import parse_date_sql
from harmonia.operators.crosswalks_sql import IDS_DIAGNOSIS_SQL
from harmonia.operators.reports import DATE_COLUMNS, ORPHAN_TABLES

PARTNER_EXTRACT_BLM_DIAGNOSES_SQL = "SELECT * FROM diagnosis WHERE SOURCE = 'BLM'"

DISTINCT_FACILITIES_SQL = "SELECT DISTINCT partner, FACILITYID FROM encounter"

LIST_PARTNERS_SQL = "SELECT DISTINCT SOURCE FROM demographic WHERE SOURCE IS NOT NULL AND SOURCE <> 'LNK'"

APPEND_EXTRA_COLUMNS_SQL = f"""
SELECT x.partner, x.omop_id, d.* EXCLUDE (partner, DIAGNOSISID)
FROM ({IDS_DIAGNOSIS_SQL}) x JOIN diagnosis d ON d.partner = x.partner AND d.DIAGNOSISID = x.DIAGNOSISID
"""

DATE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{col}' AS column_name, partner, count(*) AS rows,
       count(*) FILTER (WHERE {col} IS NULL) AS nulls,
       count(*) FILTER (WHERE {col} IS NOT NULL AND {parse_date_sql(col)} IS NULL) AS bad
FROM {table} GROUP BY partner"""
    for table, cols in DATE_COLUMNS.items() for col in cols)


def _orphans(table: str) -> str:
    enc = (f"count(*) FILTER (WHERE f.ENCOUNTERID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM encounter e "
           f"WHERE e.partner = f.partner AND e.ENCOUNTERID = f.ENCOUNTERID))"
           if table not in ("encounter", "lds_address_history") else "0")
    return f"""SELECT '{table}' AS table_name, f.partner, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM demographic d
                        WHERE d.partner = f.partner AND d.PATID = f.PATID)) AS orphan_patients,
       {enc} AS orphan_encounters
FROM {table} f GROUP BY f.partner"""


ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(_orphans(t) for t in ORPHAN_TABLES)
