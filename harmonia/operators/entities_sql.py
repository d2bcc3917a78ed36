"""Reference SQL (DuckDB) for the entity tables and drug exposure from prescriptions."""

from __future__ import annotations

from harmonia.functions.codes import FREQUENCY_PHRASES
from harmonia.functions.sql_fragments import date_sql, midnight_sql, number_sql, q, recode_sql
from harmonia.operators import crosswalks_sql as X
from harmonia.operators import vocabulary_sql as V

RUN_TS = "CAST(current_date AS TIMESTAMP)"

PERSON_SQL = f"""
SELECT f.partner, p.person_id,
       {recode_sql('f.SEX', 'gender')} AS gender_concept_id,
       CAST(year({date_sql('f.BIRTH_DATE', '1800-01-01')}) AS INTEGER) AS year_of_birth,
       CAST(month({date_sql('f.BIRTH_DATE', '1800-01-01')}) AS INTEGER) AS month_of_birth,
       CAST(day({date_sql('f.BIRTH_DATE', '1800-01-01')}) AS INTEGER) AS day_of_birth,
       {midnight_sql('f.BIRTH_DATE', '1800-01-01')} AS birth_datetime,
       {recode_sql('f.RACE', 'race')} AS race_concept_id,
       {recode_sql('f.HISPANIC', 'ethnicity')} AS ethnicity_concept_id,
       CAST(NULL AS BIGINT) AS location_id, CAST(NULL AS BIGINT) AS provider_id, CAST(NULL AS BIGINT) AS care_site_id,
       f.PATID AS person_source_value, f.SEX AS gender_source_value,
       {recode_sql('f.SEX', 'gender_source')} AS gender_source_concept_id,
       f.RACE AS race_source_value, {recode_sql('f.RACE', 'race_source')} AS race_source_concept_id,
       f.HISPANIC AS ethnicity_source_value,
       {recode_sql('f.HISPANIC', 'ethnicity_source')} AS ethnicity_source_concept_id,
       {RUN_TS} AS updated, f.SOURCE AS source, 'DEMOGRAPHIC' AS mapped_from
FROM demographic f JOIN ({X.IDS_PERSON_SQL}) p ON p.partner = f.partner AND p.PATID = f.PATID
"""

OMOP_PROVIDER_SQL = f"""
SELECT f.partner, p.provider_id, CAST(NULL AS VARCHAR) AS provider_name, f.PROVIDER_NPI AS npi,
       CAST(NULL AS VARCHAR) AS dea, std.specialty_concept_id, CAST(NULL AS BIGINT) AS care_site_id,
       CAST(NULL AS INTEGER) AS year_of_birth, {recode_sql('f.PROVIDER_SEX', 'gender')} AS gender_concept_id,
       f.PROVIDERID AS provider_source_value, f.PROVIDER_SPECIALTY_PRIMARY AS specialty_source_value,
       src.specialty_source_concept_id, f.PROVIDER_SEX AS gender_source_value,
       {recode_sql('f.PROVIDER_SEX', 'gender_source')} AS gender_source_concept_id,
       {RUN_TS} AS updated, f.SOURCE AS source, 'PROVIDER' AS mapped_from
FROM provider f
JOIN ({X.IDS_PROVIDER_SQL}) p ON p.partner = f.partner AND p.PROVIDERID = f.PROVIDERID
LEFT JOIN ({V.SPECIALTY_STANDARD_MAP_SQL}) std ON std.concept_code = f.PROVIDER_SPECIALTY_PRIMARY
LEFT JOIN ({V.SPECIALTY_SOURCE_MAP_SQL}) src ON src.concept_code = f.PROVIDER_SPECIALTY_PRIMARY
"""

ADDRESS_LOCATIONS_SQL = f"""
WITH {X.PARTNERS_CTE},
k AS (SELECT partner, ADDRESS_ZIP5 AS zip, max(ADDRESS_CITY) AS city, max(ADDRESS_STATE) AS state,
             max(ADDRESS_COUNTY) AS county, max(SOURCE) AS source,
             ('0x' || substr(md5(coalesce(ADDRESS_ZIP5, '')), 1, 3))::BIGINT AS _b
      FROM lds_address_history GROUP BY partner, ADDRESS_ZIP5)
SELECT k.partner, k.zip, k.city, k.state, k.county, k.source,
       (((row_number() OVER (PARTITION BY k.partner, k._b ORDER BY k.zip ASC NULLS FIRST) - 1) * 4096 + k._b)
         * 100 + 28) * 100 + pr.p AS location_id
FROM k JOIN partners pr ON pr.partner = k.partner
"""

LOCATION_SQL = f"""
SELECT partner, location_id, NULL AS address_1, NULL AS address_2, NULL AS city, NULL AS state, zip,
       NULL AS county, NULL AS location_source_value, {RUN_TS} AS updated, source, 'ENCOUNTER' AS mapped_from
FROM ({X.IDS_LOCATION_SQL})
UNION ALL
SELECT partner, location_id, NULL, NULL, city, state, zip, county, NULL, {RUN_TS}, source, 'LDS_ADDRESS_HISTORY'
FROM ({ADDRESS_LOCATIONS_SQL})
"""

CARE_SITE_SQL = f"""
WITH m AS (
    SELECT f.partner, c.care_site_id, l.location_id, f.FACILITYID, f.FACILITY_TYPE, f.SOURCE
    FROM encounter f
    JOIN ({X.IDS_CARE_SITE_SQL}) c ON c.partner = f.partner AND c.FACILITYID = f.FACILITYID
    LEFT JOIN ({X.IDS_LOCATION_SQL}) l ON l.partner = f.partner AND l.zip = f.FACILITY_LOCATION)
SELECT partner, care_site_id, max(FACILITYID) AS care_site_name,
       CAST(max(CAST({recode_sql('FACILITY_TYPE', 'place_of_service')} AS VARCHAR)) AS INTEGER)
         AS place_of_service_concept_id,
       location_id, max(FACILITYID) AS care_site_source_value, max(FACILITY_TYPE) AS place_of_service_source_value,
       {RUN_TS} AS updated, max(SOURCE) AS source, 'ENCOUNTER' AS mapped_from
FROM m GROUP BY partner, care_site_id, location_id
"""

VISIT_OCCURRENCE_SQL = f"""
SELECT f.partner, v.visit_occurrence_id, p.person_id,
       {recode_sql('f.ENC_TYPE', 'enc_type_to_visit')} AS visit_concept_id,
       {date_sql('f.ADMIT_DATE')} AS visit_start_date, {midnight_sql('f.ADMIT_DATE')} AS visit_start_datetime,
       {date_sql('f.DISCHARGE_DATE')} AS visit_end_date,
       {midnight_sql('f.DISCHARGE_DATE')} AS visit_end_datetime,
       32035 AS visit_type_concept_id, pv.provider_id, cs.care_site_id, f.ENC_TYPE AS visit_source_value,
       {recode_sql('f.ENC_TYPE', 'enc_type_to_visit')} AS visit_source_concept_id,
       {recode_sql('f.ADMITTING_SOURCE', 'admitting_source_to_admitting_source')} AS admitting_source_concept_id,
       f.ADMITTING_SOURCE AS admitting_source_value,
       {recode_sql('f.DISCHARGE_STATUS', 'discharge_status_to_discharge')} AS discharge_to_concept_id,
       f.DISCHARGE_STATUS AS discharge_to_source_value, CAST(NULL AS BIGINT) AS preceding_visit_occurrence_id,
       {RUN_TS} AS updated, f.SOURCE AS source, 'ENCOUNTER' AS mapped_from
FROM encounter f
JOIN ({X.IDS_PERSON_SQL}) p ON p.partner = f.partner AND p.PATID = f.PATID
JOIN ({X.IDS_VISIT_SQL}) v ON v.partner = f.partner AND v.ENCOUNTERID = f.ENCOUNTERID
LEFT JOIN ({X.IDS_PROVIDER_SQL}) pv ON pv.partner = f.partner AND pv.PROVIDERID = f.PROVIDERID
LEFT JOIN ({X.IDS_CARE_SITE_SQL}) cs ON cs.partner = f.partner AND cs.FACILITYID = f.FACILITYID
"""

SPECIMEN_SQL = f"""
SELECT f.partner, s.specimen_id, p.person_id,
       {recode_sql('f.SPECIMEN_SOURCE', 'specimen_to_specimen')} AS specimen_concept_id,
       0 AS specimen_type_concept_id, {date_sql('f.SPECIMEN_DATE')} AS specimen_date,
       {midnight_sql('f.SPECIMEN_DATE')} AS specimen_datetime, CAST(NULL AS DOUBLE) AS quantity,
       0 AS unit_concept_id, 0 AS anatomic_site_concept_id, 0 AS disease_status_concept_id,
       f.LAB_RESULT_CM_ID AS specimen_source_id, f.SPECIMEN_SOURCE AS specimen_source_value,
       NULL AS unit_source_value, NULL AS anatomic_site_source_value, NULL AS disease_status_source_value,
       {RUN_TS} AS updated, f.SOURCE AS source, 'LAB_RESULT_CM' AS mapped_from
FROM lab_result_cm f
JOIN ({X.IDS_PERSON_SQL}) p ON p.partner = f.partner AND p.PATID = f.PATID
JOIN ({X.IDS_SPECIMEN_SQL}) s ON s.partner = f.partner AND s.LAB_RESULT_CM_ID = f.LAB_RESULT_CM_ID
"""

_SIG = ("CASE " + " ".join(f"WHEN f.RX_FREQUENCY = {q(k)} THEN f.RAW_RX_MED_NAME || ' ' || {q(v)}"
                           for k, v in FREQUENCY_PHRASES.items())
        + " WHEN f.RX_FREQUENCY = 'UN' THEN 'Unknown' WHEN f.RX_FREQUENCY = 'OT' THEN 'Other'"
        + " ELSE 'No information' END")

DRUG_EXPOSURE_FROM_PRESCRIBING_SQL = f"""
WITH src AS (SELECT * FROM ({V.SOURCE_CONCEPT_MAP_SQL}) WHERE domain_id = 'Drug')
SELECT f.partner, o.omop_id AS drug_exposure_id, p.person_id, std.concept_id AS drug_concept_id,
       {date_sql('f.RX_START_DATE')} AS drug_exposure_start_date,
       {midnight_sql('f.RX_START_DATE')} AS drug_exposure_start_datetime,
       {date_sql('f.RX_END_DATE')} AS drug_exposure_end_date,
       {midnight_sql('f.RX_END_DATE')} AS drug_exposure_end_datetime,
       {date_sql('f.RX_END_DATE')} AS verbatim_end_date, 32833 AS drug_type_concept_id,
       NULL AS stop_reason, {number_sql('f.RX_REFILLS')} AS refills, {number_sql('f.RX_QUANTITY')} AS quantity,
       {number_sql('f.RX_DAYS_SUPPLY')} AS days_supply, {_SIG} AS sig,
       {recode_sql('f.RX_ROUTE', 'route')} AS route_concept_id, NULL AS lot_number, pv.provider_id,
       v.visit_occurrence_id, CAST(NULL AS BIGINT) AS visit_detail_id, f.RXNORM_CUI AS drug_source_value,
       src.source_concept_id AS drug_source_concept_id, f.RX_ROUTE AS route_source_value,
       f.RX_DOSE_ORDERED_UNIT AS dose_unit_source_value,
       {RUN_TS} AS updated, f.SOURCE AS source, 'PRESCRIBING' AS mapped_from
FROM prescribing f
JOIN ({X.IDS_PERSON_SQL}) p ON p.partner = f.partner AND p.PATID = f.PATID
JOIN src ON src.concept_code = f.RXNORM_CUI AND src.code_type = 'RX'
LEFT JOIN ({V.DRUG_STANDARD_MAP_SQL}) std ON std.concept_code = f.RXNORM_CUI AND std.code_type = 'RX'
JOIN ({X.IDS_PRESCRIBING_SQL}) o ON o.partner = f.partner AND o.PRESCRIBINGID = f.PRESCRIBINGID
LEFT JOIN ({X.IDS_VISIT_SQL}) v ON v.partner = f.partner AND v.ENCOUNTERID = f.ENCOUNTERID
LEFT JOIN ({X.IDS_PROVIDER_SQL}) pv ON pv.partner = f.partner AND pv.PROVIDERID = f.RX_PROVIDERID
"""

VISIT_TYPE_SUMMARY_SQL = f"""
SELECT partner, visit_concept_id, count(*) AS visits, count(DISTINCT person_id) AS patients,
       count(*) FILTER (WHERE visit_end_date = DATE '1900-01-01') AS open_ended_visits
FROM ({VISIT_OCCURRENCE_SQL}) GROUP BY partner, visit_concept_id
"""
