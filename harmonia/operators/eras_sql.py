"""Reference SQL (DuckDB) for eras. Ids of eras are left out; days are counted one by one."""

from __future__ import annotations

from harmonia.functions.sql_fragments import date_sql, number_sql, recode_sql
from harmonia.operators import crosswalks_sql as X
from harmonia.operators import vocabulary_sql as V
from harmonia.operators.routing_sql import CONDITION_OCCURRENCE_SQL


def joined_sql(rows: str, keys: str, gap: int) -> str:
    """``rows`` (keys, id, s, e) with the number of their era, ``k``."""
    before = f"max(e) OVER (PARTITION BY {keys} ORDER BY s, e, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"""
SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY s, e, id ROWS UNBOUNDED PRECEDING) AS k
FROM (SELECT *, CASE WHEN s - {before} <= {gap} THEN 0 ELSE 1 END AS opens
      FROM (SELECT DISTINCT * FROM ({rows})))
"""


_CONDITIONS = f"""
SELECT partner, person_id, condition_concept_id, condition_occurrence_id AS id, condition_start_date AS s,
       greatest(condition_start_date, condition_end_date) AS e
FROM ({CONDITION_OCCURRENCE_SQL})
WHERE condition_concept_id IS NOT NULL AND condition_start_date <> DATE '1900-01-01'
"""

CONDITION_ERA_SQL = f"""
SELECT partner, person_id, condition_concept_id, min(s) AS condition_era_start_date, max(e) AS condition_era_end_date,
       count(DISTINCT id) AS condition_occurrence_count
FROM ({joined_sql(_CONDITIONS, 'partner, person_id, condition_concept_id', 30)})
GROUP BY partner, person_id, condition_concept_id, k
"""


def drug_era_sql(exposures: str) -> str:
    """Drug eras of a table or query of drug exposures."""
    rows = f"""
SELECT partner, person_id, drug_concept_id, drug_exposure_id AS id, drug_exposure_start_date AS s,
       greatest(drug_exposure_start_date, drug_exposure_end_date,
                CASE WHEN mapped_from IN ('PRESCRIBING', 'DISPENSING') AND days_supply BETWEEN 1 AND 366
                     THEN drug_exposure_start_date + CAST(floor(days_supply) AS INTEGER) - 1 END) AS e
FROM {exposures} WHERE drug_concept_id IS NOT NULL AND drug_exposure_start_date <> DATE '1900-01-01'
"""
    keys = "partner, person_id, drug_concept_id"
    return f"""
WITH n AS MATERIALIZED ({joined_sql(rows, keys, 30)}),
days AS (SELECT {keys}, k, count(DISTINCT day) AS covered
         FROM (SELECT {keys}, k, unnest(generate_series(s, e, INTERVAL 1 DAY)) AS day FROM n) GROUP BY {keys}, k)
SELECT {keys}, min(s) AS drug_era_start_date, max(e) AS drug_era_end_date, count(DISTINCT id) AS drug_exposure_count,
       max(e) - min(s) + 1 - any_value(covered) AS gap_days
FROM n JOIN days USING ({keys}, k) GROUP BY {keys}, k
"""


_SUPPLY = number_sql("f.RX_DAYS_SUPPLY")
DOSE_ERA_SQL = f"""
WITH src AS (SELECT * FROM ({V.SOURCE_CONCEPT_MAP_SQL}) WHERE domain_id = 'Drug'),
doses AS (
    SELECT DISTINCT f.partner, p.person_id, std.concept_id AS drug_concept_id, f.RX_DOSE_ORDERED_UNIT AS unit_source_value, o.omop_id,
           {date_sql('f.RX_START_DATE')} AS s,
           greatest({date_sql('f.RX_START_DATE')}, {date_sql('f.RX_END_DATE')},
                    CASE WHEN {_SUPPLY} BETWEEN 1 AND 366
                         THEN {date_sql('f.RX_START_DATE')} + CAST(floor({_SUPPLY}) AS INTEGER) - 1 END) AS e,
           {number_sql('f.RX_DOSE_ORDERED')} * CASE f.RX_FREQUENCY WHEN '02' THEN 2 WHEN '03' THEN 3 WHEN '04' THEN 4 ELSE 1 END AS dose
    FROM prescribing f
    JOIN ({X.IDS_PERSON_SQL}) p ON p.partner = f.partner AND p.PATID = f.PATID
    JOIN src ON src.concept_code = f.RXNORM_CUI AND src.code_type = 'RX'
    JOIN ({V.DRUG_STANDARD_MAP_SQL}) std ON std.concept_code = f.RXNORM_CUI AND std.code_type = 'RX'
    JOIN ({X.IDS_PRESCRIBING_SQL}) o ON o.partner = f.partner AND o.PRESCRIBINGID = f.PRESCRIBINGID
    WHERE f.RX_FREQUENCY IN ('01', '02', '03', '04', '05', '06', '10') AND {number_sql('f.RX_DOSE_ORDERED')} > 0
      AND f.RX_DOSE_ORDERED_UNIT NOT IN ('NI', 'UN', 'OT') AND {date_sql('f.RX_START_DATE')} <> DATE '1900-01-01'),
days AS (
    SELECT partner, person_id, drug_concept_id, unit_source_value, CAST(day AS DATE) AS day, round(sum(dose), 6) AS dose_value
    FROM (SELECT *, unnest(generate_series(s, e, INTERVAL 1 DAY)) AS day FROM doses) GROUP BY ALL),
runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY partner, person_id, drug_concept_id, unit_source_value, dose_value ORDER BY day)
                         AS INTEGER) AS run FROM days)
SELECT partner, person_id, drug_concept_id, {recode_sql('unit_source_value', 'result_unit_to_unit')} AS unit_concept_id, unit_source_value,
       dose_value, min(day) AS dose_era_start_date, max(day) AS dose_era_end_date
FROM runs GROUP BY partner, person_id, drug_concept_id, unit_source_value, dose_value, run
"""
