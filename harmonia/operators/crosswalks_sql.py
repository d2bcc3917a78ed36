"""Reference SQL (DuckDB) for the id crosswalks, over views named after the source tables.

Each constant states, independently of the DataFrame code, what its crosswalk holds: the
distinct keys of each partner and the id formula of :mod:`harmonia.functions.ids`.
"""

from __future__ import annotations

from harmonia.registry import DEFAULT_PARTNERS

PARTNERS_CTE = "partners(partner, p) AS (VALUES " + ", ".join(
    f"('{code}', {num})" for code, num in DEFAULT_PARTNERS.items()) + ")"


def _bucket(expr: str) -> str:
    return f"('0x' || substr(md5(coalesce({expr}, '')), 1, 3))::BIGINT"


def mint_sql(keys_query: str, key: str, id_col: str, offset: int | None = None, extra: str = "") -> str:
    """SQL minting ids over the distinct (partner, key) rows of ``keys_query``."""
    seq = f"((row_number() OVER (PARTITION BY k.partner, k._b ORDER BY k.{key} ASC NULLS FIRST) - 1) * 4096 + k._b)"
    ident = f"{seq} * 100 + pr.p" if offset is None else f"({seq} * 100 + {offset}) * 100 + pr.p"
    extra_sel = f", {extra}" if extra else ""
    return f"""
WITH {PARTNERS_CTE},
keys AS ({keys_query}),
k AS (SELECT *, {_bucket(key)} AS _b FROM keys)
SELECT k.partner, k.{key}, {ident} AS {id_col}{extra_sel}
FROM k JOIN partners pr ON pr.partner = k.partner
"""


def _distinct(table: str, key: str, where: str = "") -> str:
    cond = f" WHERE {where}" if where else ""
    return f"SELECT DISTINCT partner, {key} FROM {table}{cond}"


IDS_PERSON_SQL = mint_sql(_distinct("demographic", "PATID"), "PATID", "person_id")
IDS_PROVIDER_SQL = mint_sql(_distinct("provider", "PROVIDERID"), "PROVIDERID", "provider_id")
IDS_VISIT_SQL = mint_sql(_distinct("encounter", "ENCOUNTERID"), "ENCOUNTERID", "visit_occurrence_id")
IDS_CARE_SITE_SQL = mint_sql(_distinct("encounter", "FACILITYID", "FACILITYID IS NOT NULL"), "FACILITYID",
                             "care_site_id")
IDS_ADDRESS_SQL = mint_sql(_distinct("lds_address_history", "ADDRESSID"), "ADDRESSID", "address_id", 9)
IDS_DIAGNOSIS_SQL = mint_sql(_distinct("diagnosis", "DIAGNOSISID"), "DIAGNOSISID", "omop_id", 3)
IDS_PROCEDURES_SQL = mint_sql(_distinct("procedure_records", "PROCEDURESID"), "PROCEDURESID", "omop_id", 12)
IDS_LAB_RESULT_SQL = mint_sql(_distinct("lab_result_cm", "LAB_RESULT_CM_ID"), "LAB_RESULT_CM_ID", "omop_id", 1)
IDS_LAB_PROCEDURE_SQL = mint_sql(_distinct("lab_result_cm", "LAB_RESULT_CM_ID", "LAB_PX IS NOT NULL"),
                                 "LAB_RESULT_CM_ID", "omop_id", 14)
IDS_SPECIMEN_SQL = mint_sql(
    _distinct("lab_result_cm", "LAB_RESULT_CM_ID",
              "SPECIMEN_SOURCE IS NOT NULL AND SPECIMEN_SOURCE NOT IN ('NI', 'UN', 'OT')"),
    "LAB_RESULT_CM_ID", "specimen_id", 15)
IDS_PRESCRIBING_SQL = mint_sql(_distinct("prescribing", "PRESCRIBINGID"), "PRESCRIBINGID", "omop_id", 5)

IDS_LOCATION_SQL = f"""
WITH {PARTNERS_CTE},
zips AS (
    SELECT partner, FACILITY_LOCATION AS zip, SOURCE FROM encounter
    UNION ALL
    SELECT partner, ADDRESS_ZIP5 AS zip, SOURCE FROM lds_address_history),
k AS (SELECT partner, zip, min(SOURCE) AS source, {_bucket('zip')} AS _b FROM zips GROUP BY partner, zip)
SELECT k.partner, k.zip,
       (((row_number() OVER (PARTITION BY k.partner, k._b ORDER BY k.zip ASC NULLS FIRST) - 1) * 4096 + k._b)
         * 100 + 29) * 100 + pr.p AS location_id,
       k.source
FROM k JOIN partners pr ON pr.partner = k.partner
"""

# A text is a populated numeric measure when it reads as a non-zero decimal number.
_NUMBER = "regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"


def _measured(c: str) -> str:
    return f"({_NUMBER.format(c=c)} AND TRY_CAST(trim({c}) AS DOUBLE) <> 0)"


def _informative(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN ('NI', 'UN', 'OT'))"


VITAL_MEASURES_SQL = " UNION ALL ".join(
    f"SELECT partner, VITALID, '{name}' AS data_type, {off} AS o FROM vital WHERE "
    + (_measured(col) if numeric else _informative(col))
    for name, col, off, numeric in (
        ("WT", "WT", 20, True), ("HT", "HT", 21, True), ("BMI", "ORIGINAL_BMI", 22, True),
        ("DIASTOLIC", "DIASTOLIC", 23, True), ("SYSTOLIC", "SYSTOLIC", 24, True),
        ("SMOKING", "SMOKING", 25, False), ("TOBACCO", "TOBACCO", 26, False),
        ("TOBACCO_TYPE", "TOBACCO_TYPE", 27, False)))

IDS_VITAL_SQL = f"""
WITH {PARTNERS_CTE},
m AS (SELECT DISTINCT * FROM ({VITAL_MEASURES_SQL})),
k AS (SELECT *, {_bucket('VITALID')} AS _b FROM m)
SELECT k.partner, k.VITALID, k.data_type,
       (((row_number() OVER (PARTITION BY k.partner, k.data_type, k._b ORDER BY k.VITALID ASC NULLS FIRST) - 1)
          * 4096 + k._b) * 100 + k.o) * 100 + pr.p AS omop_id
FROM k JOIN partners pr ON pr.partner = k.partner
"""

PATIENT_LOCATION_SQL = f"""
WITH loc AS ({IDS_LOCATION_SQL}),
addr AS (
    SELECT partner, PATID, ADDRESS_ZIP5 AS zip,
           CASE WHEN regexp_full_match(ADDRESS_PERIOD_START, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                THEN try_strptime(ADDRESS_PERIOD_START, '%Y-%m-%d')::DATE END AS start
    FROM lds_address_history WHERE ADDRESS_ZIP5 IS NOT NULL),
m AS (SELECT a.partner, a.PATID, a.start, l.location_id FROM addr a
      JOIN loc l ON l.partner = a.partner AND l.zip = a.zip WHERE a.start IS NOT NULL)
SELECT partner, PATID, arg_max(location_id, (start, location_id)) AS location_id
FROM m GROUP BY partner, PATID
"""

_DEATH_KEY = ("PATID", "DEATH_CAUSE", "DEATH_CAUSE_CODE", "DEATH_CAUSE_TYPE", "DEATH_CAUSE_SOURCE")
_DEATH_HASH = "to_json([" + ", ".join(f"coalesce('v' || {c}, 'n')" for c in _DEATH_KEY) + "])"

IDS_DEATH_CAUSE_SQL = f"""
WITH {PARTNERS_CTE},
k AS (SELECT DISTINCT partner, {', '.join(_DEATH_KEY)} FROM death_cause),
b AS (SELECT *, ('0x' || substr(md5(CAST({_DEATH_HASH} AS VARCHAR)), 1, 3))::BIGINT AS _b FROM k)
SELECT b.partner, {', '.join('b.' + c for c in _DEATH_KEY)},
       (((row_number() OVER (PARTITION BY b.partner, b._b ORDER BY
           {', '.join(f'b.{c} ASC NULLS FIRST' for c in _DEATH_KEY)}) - 1) * 4096 + b._b) * 100 + 13) * 100 + pr.p
         AS omop_id
FROM b JOIN partners pr ON pr.partner = b.partner
"""
