"""Supplementary tables: source columns the target model has no place for.

Each row carries the fact's own id and its person id, then the pass-through columns as
delivered text. No vocabulary filter applies, so facts that routing drops are kept here.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.operators.crosswalks import DEATH_CAUSE_KEY
from harmonia.operators.keys import OwnIds, resolve_optional, resolve_own, resolve_required

# Pass-through columns of each supplementary table, in order.
PASS_THROUGH: dict[str, list[str]] = {
    "demographic": "SEXUAL_ORIENTATION GENDER_IDENTITY BIOBANK_FLAG PAT_PREF_LANGUAGE_SPOKEN RAW_SEX RAW_SEXUAL_ORIENTATION RAW_GENDER_IDENTITY RAW_HISPANIC RAW_RACE RAW_PAT_PREF_LANGUAGE_SPOKEN".split(),
    "encounter": "DRG DRG_TYPE PAYER_TYPE_PRIMARY PAYER_TYPE_SECONDARY FACILITY_TYPE RAW_SITEID RAW_ENC_TYPE RAW_DISCHARGE_DISPOSITION RAW_DISCHARGE_STATUS RAW_DRG_TYPE RAW_ADMITTING_SOURCE RAW_FACILITY_TYPE RAW_PAYER_TYPE_PRIMARY RAW_PAYER_NAME_PRIMARY RAW_PAYER_ID_PRIMARY RAW_PAYER_TYPE_SECONDARY RAW_PAYER_NAME_SECONDARY RAW_PAYER_ID_SECONDARY".split(),
    "diagnosis": "PDX DX_POA RAW_DX RAW_DX_TYPE RAW_DX_SOURCE RAW_PDX RAW_DX_POA".split(),
    "procedure_records": "RAW_PX RAW_PX_TYPE RAW_PPX".split(),
    "condition": "ONSET_DATE RAW_CONDITION_STATUS RAW_CONDITION RAW_CONDITION_TYPE RAW_CONDITION_SOURCE".split(),
    "lab_result_cm": "LAB_LOINC_SOURCE PRIORITY RESULT_LOC NORM_MODIFIER_LOW NORM_MODIFIER_HIGH ABN_IND RAW_LAB_NAME RAW_LAB_CODE RAW_PANEL RAW_RESULT RAW_UNIT RAW_ORDER_DEPT RAW_FACILITY_CODE".split(),
    "vital": "RAW_DIASTOLIC RAW_SYSTOLIC RAW_BP_POSITION RAW_SMOKING RAW_TOBACCO RAW_TOBACCO_TYPE".split(),
    "obs_clin": "OBSCLIN_RESULT_SNOMED OBSCLIN_ABN_IND RAW_OBSCLIN_NAME RAW_OBSCLIN_CODE RAW_OBSCLIN_TYPE RAW_OBSCLIN_RESULT RAW_OBSCLIN_MODIFIER RAW_OBSCLIN_UNIT".split(),
    "obs_gen": "OBSGEN_TABLE_MODIFIED OBSGEN_ID_MODIFIED OBSGEN_ABN_IND RAW_OBSGEN_NAME RAW_OBSGEN_CODE RAW_OBSGEN_TYPE RAW_OBSGEN_RESULT RAW_OBSGEN_UNIT".split(),
    "dispensing": "DISPENSE_SOURCE RAW_NDC RAW_DISPENSE_DOSE_DISP RAW_DISPENSE_DOSE_DISP_UNIT RAW_DISPENSE_ROUTE".split(),
    "med_admin": "MEDADMIN_TYPE MEDADMIN_SOURCE RAW_MEDADMIN_MED_NAME RAW_MEDADMIN_CODE RAW_MEDADMIN_DOSE_ADMIN RAW_MEDADMIN_DOSE_ADMIN_UNIT RAW_MEDADMIN_ROUTE".split(),
    "prescribing": "RX_ORDER_DATE RX_ORDER_TIME RX_DOSE_FORM RX_PRN_FLAG RX_BASIS RX_SOURCE RX_DISPENSE_AS_WRITTEN RAW_RX_MED_NAME RAW_RX_FREQUENCY RAW_RXNORM_CUI RAW_RX_QUANTITY RAW_RX_NDC RAW_RX_DOSE_ORDERED RAW_RX_DOSE_ORDERED_UNIT RAW_RX_ROUTE RAW_RX_REFILLS".split(),
    "immunization": "VX_RECORD_DATE VX_CODE_TYPE VX_STATUS VX_STATUS_REASON VX_BODY_SITE VX_MANUFACTURER VX_EXP_DATE RAW_VX_NAME RAW_VX_CODE RAW_VX_CODE_TYPE RAW_VX_DOSE RAW_VX_DOSE_UNIT RAW_VX_ROUTE RAW_VX_BODY_SITE RAW_VX_STATUS RAW_VX_STATUS_REASON RAW_VX_MANUFACTURER".split(),
    "death": "DEATH_DATE_IMPUTE DEATH_SOURCE DEATH_MATCH_CONFIDENCE".split(),
    "death_cause": ["DEATH_CAUSE_CONFIDENCE"],
    "provider": "PROVIDER_NPI_FLAG RAW_PROVIDER_SPECIALTY_PRIMARY".split(),
    "lds_address_history": "ADDRESS_USE ADDRESS_TYPE ADDRESS_PREFERRED ADDRESS_PERIOD_START ADDRESS_PERIOD_END".split(),
}


def _out(df: DataFrame, ids: list[str], table: str, run_ts: _dt.datetime, mapped_from: str) -> DataFrame:
    return df.select(
        "partner", *ids, *[F.col(c).cast("string") for c in PASS_THROUGH[table]],
        F.lit(run_ts).cast("timestamp_ntz").alias("updated"),
        F.col("SOURCE").alias("source"),
        F.lit(mapped_from).alias("mapped_from"),
    )


def keyed_supplementary(source: DataFrame, table: str, ids_person: DataFrame | None, own: OwnIds | None,
                        own_key: str, own_id: str, id_name: str, run_ts: _dt.datetime,
                        mapped_from: str) -> DataFrame:
    """Supplementary rows of a source keyed by one natural key column.

    ``own`` is the source's crosswalk, or a step minting its ids in place over the whole source.
    """
    df = source
    ids = []
    if own is not None:
        df = resolve_own(df, own, [own_key], own_id, id_name)
        ids.append(id_name)
    if ids_person is not None:
        df = resolve_required(df, ids_person, "PATID", "PATID", "person_id", "person_id")
        ids.append("person_id")
    return _out(df, ids, table, run_ts, mapped_from)


def demographic_supplementary(demographic, ids_person, run_ts):
    return keyed_supplementary(demographic, "demographic", ids_person, None, "", "", "", run_ts, "DEMOGRAPHIC")


def encounter_supplementary(encounter, ids_person, ids_visit, run_ts):
    return keyed_supplementary(encounter, "encounter", ids_person, ids_visit, "ENCOUNTERID", "visit_occurrence_id",
                               "visit_occurrence_id", run_ts, "ENCOUNTER")


def diagnosis_supplementary(diagnosis, ids_person, ids_diagnosis, run_ts):
    # The id column keeps the target model's spelling.
    return keyed_supplementary(diagnosis, "diagnosis", ids_person, ids_diagnosis, "DIAGNOSISID", "omop_id",
                               "diagnosis_supplentary_id", run_ts, "DIAGNOSIS")


def procedures_supplementary(procedures, ids_person, ids_procedures, run_ts):
    return keyed_supplementary(procedures, "procedure_records", ids_person, ids_procedures, "PROCEDURESID",
                               "omop_id", "procedures_supplementary_id", run_ts, "PROCEDURES")


def condition_supplementary(condition, ids_person, ids_condition, run_ts):
    return keyed_supplementary(condition, "condition", ids_person, ids_condition, "CONDITIONID", "omop_id",
                               "condition_supplementary_id", run_ts, "CONDITION")


def lab_result_cm_supplementary(lab, ids_person, ids_lab_result, run_ts):
    # The id column keeps the target model's spelling.
    return keyed_supplementary(lab, "lab_result_cm", ids_person, ids_lab_result, "LAB_RESULT_CM_ID", "omop_id",
                               "Lab_result_cm_supplementary_id", run_ts, "LAB_RESULT_CM")


def obs_clin_supplementary(obs_clin, ids_person, ids_obs_clin, run_ts):
    return keyed_supplementary(obs_clin, "obs_clin", ids_person, ids_obs_clin, "OBSCLINID", "omop_id",
                               "obs_clin_supplementary_id", run_ts, "OBS_CLIN")


def obs_gen_supplementary(obs_gen, ids_person, ids_obs_gen, run_ts):
    return keyed_supplementary(obs_gen, "obs_gen", ids_person, ids_obs_gen, "OBSGENID", "omop_id",
                               "obs_gen_supplementary_id", run_ts, "OBS_GEN")


def dispensing_supplementary(dispensing, ids_person, ids_dispensing, run_ts):
    return keyed_supplementary(dispensing, "dispensing", ids_person, ids_dispensing, "DISPENSINGID", "omop_id",
                               "dispensing_supplementary_id", run_ts, "DISPENSING")


def med_admin_supplementary(med_admin, ids_person, ids_med_admin, run_ts):
    return keyed_supplementary(med_admin, "med_admin", ids_person, ids_med_admin, "MEDADMINID", "omop_id",
                               "med_admin_supplementary_id", run_ts, "MED_ADMIN")


def prescribing_supplementary(prescribing, ids_person, ids_prescribing, run_ts):
    return keyed_supplementary(prescribing, "prescribing", ids_person, ids_prescribing, "PRESCRIBINGID", "omop_id",
                               "prescribing_supplementary_id", run_ts, "PRESCRIBING")


def immunization_supplementary(immunization, ids_person, ids_immunization, run_ts):
    return keyed_supplementary(immunization, "immunization", ids_person, ids_immunization, "IMMUNIZATIONID",
                               "omop_id", "immunization_supplementary_id", run_ts, "IMMUNIZATION")


def death_supplementary(death, ids_person, run_ts):
    return keyed_supplementary(death, "death", ids_person, None, "", "", "", run_ts, "DEATH")


def provider_supplementary(provider, ids_provider, run_ts):
    return keyed_supplementary(provider, "provider", None, ids_provider, "PROVIDERID", "provider_id",
                               "provider_id", run_ts, "PROVIDER")


def death_cause_supplementary(death_cause, ids_person, ids_death_cause, run_ts):
    """Keyed by the five raw identifying columns, NULL-safe."""
    df = resolve_own(death_cause, ids_death_cause, DEATH_CAUSE_KEY, "omop_id", "death_cause_supplementary_id",
                     null_safe=True)
    df = resolve_required(df, ids_person, "PATID", "PATID", "person_id", "person_id")
    return _out(df, ["death_cause_supplementary_id", "person_id"], "death_cause", run_ts, "DEATH_CAUSE")


def vital_supplementary(vital, ids_person, ids_vital, run_ts):
    """One row per matching measure id of the reading, or one row with a NULL id."""
    df = resolve_required(vital, ids_person, "PATID", "PATID", "person_id", "person_id")
    v = ids_vital.select("partner", "VITALID", F.col("omop_id").alias("vital_supplementary_id"))
    df = df.join(v, ["partner", "VITALID"], "left")
    return _out(df, ["vital_supplementary_id", "person_id"], "vital", run_ts, "VITAL")


def lds_address_history_supplementary(lds, ids_person, ids_address, address_locations, run_ts):
    df = resolve_required(lds, ids_address, "ADDRESSID", "ADDRESSID", "address_id", "address_id")
    df = resolve_required(df, ids_person, "PATID", "PATID", "person_id", "person_id")
    locs = address_locations.where(F.col("zip").isNotNull())
    df = resolve_optional(df, locs, "ADDRESS_ZIP5", "zip", "location_id", "location_id")
    return _out(df, ["address_id", "person_id", "location_id"], "lds_address_history", run_ts,
                "lds_address_history")
