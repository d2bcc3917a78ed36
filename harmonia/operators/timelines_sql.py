"""Reference SQL (DuckDB) for facts set against a patient's dated periods."""

from __future__ import annotations

from harmonia.functions.sql_fragments import parse_date_sql
from harmonia.operators import crosswalks_sql as X
from harmonia.operators.entities_sql import VISIT_OCCURRENCE_SQL
from harmonia.operators.eras_sql import joined_sql
from harmonia.operators.routing_sql import EVENTS_SQL

_FACTS = "\nUNION ALL\n".join(
    f"SELECT partner, PATID, '{name}' AS fact_table, {parse_date_sql(date)} AS day FROM {table}"
    for name, date, table in (
        ("encounter", "ADMIT_DATE", "encounter"), ("diagnosis", "ADMIT_DATE", "diagnosis"), ("procedure_records", "PX_DATE", "procedure_records"),
        ("lab_result_cm", "RESULT_DATE", "lab_result_cm"), ("vital", "MEASURE_DATE", "vital"), ("prescribing", "RX_START_DATE", "prescribing"),
        ("condition", "REPORT_DATE", "finding_extracts WHERE extract = 'condition'"),
        ("med_admin", "MEDADMIN_START_DATE", "medication_extracts WHERE extract = 'med_admin'"),
        ("dispensing", "DISPENSE_DATE", "medication_extracts WHERE extract = 'dispensing'"),
        ("immunization", "VX_ADMIN_DATE", "medication_extracts WHERE extract = 'immunization'"),
        ("obs_clin", "OBSCLIN_START_DATE", "finding_extracts WHERE extract = 'obs_clin'"),
        ("obs_gen", "OBSGEN_START_DATE", "finding_extracts WHERE extract = 'obs_gen'")))

RECORD_TIMING_REPORT_SQL = f"""
WITH born AS (SELECT partner, PATID, min({parse_date_sql('BIRTH_DATE')}) AS birth FROM demographic GROUP BY ALL),
died AS (SELECT partner, PATID, max({parse_date_sql('DEATH_DATE')}) AS death FROM patient_extracts WHERE extract = 'death' GROUP BY ALL),
enrolled AS (SELECT DISTINCT partner, PATID, {parse_date_sql('ENR_START_DATE')} AS s,
                    coalesce({parse_date_sql('ENR_END_DATE')}, DATE '9999-12-31') AS e
             FROM patient_extracts WHERE extract = 'enrollment'),
inside AS (SELECT DISTINCT f.partner, f.PATID, f.day FROM ({_FACTS}) f
           JOIN enrolled r ON r.partner = f.partner AND r.PATID = f.PATID AND f.day BETWEEN r.s AND r.e)
SELECT f.partner, f.fact_table, count(f.day) AS dated_rows, count(*) FILTER (WHERE f.day < birth) AS before_birth, count(*) FILTER (WHERE f.day > death) AS after_death,
       count(*) FILTER (WHERE f.day IS NOT NULL AND i.day IS NULL) AS outside_enrollment
FROM ({_FACTS}) f
LEFT JOIN born b ON b.partner = f.partner AND b.PATID = f.PATID
LEFT JOIN died d ON d.partner = f.partner AND d.PATID = f.PATID
LEFT JOIN inside i ON i.partner = f.partner AND i.PATID = f.PATID AND i.day = f.day
GROUP BY f.partner, f.fact_table
"""

VISIT_HOME_LOCATION_SQL = f"""
WITH v AS MATERIALIZED (SELECT row_number() OVER () AS n, partner, visit_occurrence_id, person_id, visit_start_date FROM ({VISIT_OCCURRENCE_SQL})),
a AS (SELECT h.partner, p.person_id, h.ADDRESS_ZIP5 AS zip, l.location_id, {parse_date_sql('h.ADDRESS_PERIOD_START')} AS s,
             coalesce({parse_date_sql('h.ADDRESS_PERIOD_END')}, DATE '9999-12-31') AS e
      FROM lds_address_history h
      JOIN ({X.IDS_PERSON_SQL}) p ON p.partner = h.partner AND p.PATID = h.PATID
      JOIN ({X.IDS_LOCATION_SQL}) l ON l.partner = h.partner AND l.zip = h.ADDRESS_ZIP5),
best AS (SELECT n, location_id, zip, s, row_number() OVER (PARTITION BY n ORDER BY s DESC, location_id DESC) AS place
         FROM v JOIN a ON a.partner = v.partner AND a.person_id = v.person_id AND visit_start_date BETWEEN s AND e
         WHERE visit_start_date <> DATE '1900-01-01')
SELECT partner, visit_occurrence_id, person_id, visit_start_date, location_id, zip, s AS address_start_date
FROM v LEFT JOIN best ON best.n = v.n AND place = 1
"""

INFERRED_VISITS_SQL = f"""
WITH e AS MATERIALIZED (SELECT row_number() OVER () AS n, partner, mapped_from, common_id, person_id, event_start_date
                        FROM ({EVENTS_SQL}) WHERE visit_occurrence_id IS NULL),
v AS MATERIALIZED (SELECT partner, person_id, visit_occurrence_id AS id, visit_start_date AS s, visit_end_date AS u FROM ({VISIT_OCCURRENCE_SQL})
      WHERE visit_start_date <> DATE '1900-01-01'),
best AS (SELECT n, id, row_number() OVER (PARTITION BY n ORDER BY s DESC, greatest(s, u), id) AS place
         FROM e JOIN v ON v.partner = e.partner AND v.person_id = e.person_id
          AND (event_start_date = s OR event_start_date BETWEEN s AND u)
         WHERE event_start_date <> DATE '1900-01-01')
SELECT partner, mapped_from, common_id, e.person_id, event_start_date, id AS visit_occurrence_id
FROM e LEFT JOIN best ON best.n = e.n AND place = 1
"""

_STAY_ROWS = f"""
SELECT *, coalesce(discharge, s) AS e
FROM (SELECT f.partner, p.person_id, f.ENCOUNTERID AS id, {parse_date_sql('f.ADMIT_DATE')} AS s,
             CASE WHEN {parse_date_sql('f.DISCHARGE_DATE')} >= {parse_date_sql('f.ADMIT_DATE')}
                  THEN {parse_date_sql('f.DISCHARGE_DATE')} END AS discharge
      FROM encounter f JOIN ({X.IDS_PERSON_SQL}) p ON p.partner = f.partner AND p.PATID = f.PATID
      WHERE upper(f.ENC_TYPE) IN ('IP', 'EI'))
WHERE s IS NOT NULL
"""

INPATIENT_STAYS_SQL = f"""
WITH stays AS (
    SELECT partner, person_id, min(s) AS admit_date, max(discharge) AS discharge_date, count(DISTINCT id) AS encounters
    FROM ({joined_sql(_STAY_ROWS, 'partner, person_id', 0)}) GROUP BY partner, person_id, k),
n AS (SELECT *, lead(admit_date) OVER (PARTITION BY partner, person_id ORDER BY admit_date) AS next_admit_date FROM stays)
SELECT *, CASE WHEN discharge_date IS NOT NULL THEN coalesce(next_admit_date - discharge_date <= 30, FALSE) END AS readmitted FROM n
"""
