"""Reference SQL (DuckDB) for condition incidence, counting every observed day of every patient."""

from __future__ import annotations

from harmonia.functions.sql_fragments import parse_date_sql
from harmonia.operators import crosswalks_sql as X
from harmonia.operators.routing_sql import CONDITION_OCCURRENCE_SQL

CONDITION_INCIDENCE_SQL = f"""
WITH days AS MATERIALIZED (
    SELECT DISTINCT partner, person_id, CAST(day AS DATE) AS day
    FROM (SELECT r.partner, p.person_id, unnest(generate_series(
              greatest({parse_date_sql('r.ENR_START_DATE')}, DATE '2015-01-01'),
              least(coalesce({parse_date_sql('r.ENR_END_DATE')}, DATE '9999-12-31'), DATE '2024-12-31'), INTERVAL 1 DAY)) AS day
          FROM patient_extracts r JOIN ({X.IDS_PERSON_SQL}) p ON p.partner = r.partner AND p.PATID = r.PATID
          WHERE r.extract = 'enrollment' AND {parse_date_sql('r.ENR_START_DATE')} IS NOT NULL)),
onsets AS MATERIALIZED (
    SELECT partner, person_id, condition_concept_id, min(condition_start_date) AS onset FROM ({CONDITION_OCCURRENCE_SQL})
    WHERE condition_concept_id IS NOT NULL AND condition_start_date <> DATE '1900-01-01' GROUP BY ALL),
cases AS MATERIALIZED (
    SELECT o.partner, condition_concept_id, year(onset) AS year, count(*) AS new_cases
    FROM onsets o JOIN days d ON d.partner = o.partner AND d.person_id = o.person_id AND d.day = o.onset GROUP BY ALL),
yearly AS MATERIALIZED (SELECT partner, year(day) AS year, count(*) AS total FROM days GROUP BY ALL),
past AS (SELECT o.partner, condition_concept_id, year(day) AS year, count(*) AS n
         FROM onsets o JOIN days d ON d.partner = o.partner AND d.person_id = o.person_id AND d.day > o.onset GROUP BY ALL)
SELECT c.partner, c.condition_concept_id, CAST(c.year AS INTEGER) AS year, new_cases, total - coalesce(n, 0) AS days_at_risk,
       new_cases * 365250 / (total - coalesce(n, 0)) AS rate_per_1000_years
FROM cases c JOIN yearly y ON y.partner = c.partner AND y.year = c.year
LEFT JOIN past p ON p.partner = c.partner AND p.condition_concept_id = c.condition_concept_id AND p.year = c.year
"""
