"""Drug exposure from administrations, prescriptions, dispensings and immunizations.

Each source needs its patient and its own id, requires a source drug concept for its
(code, code type) - invalid concepts are kept - and takes standard drug concepts when the
drug map has them (NULL otherwise). The four results share one schema and are unioned.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions.codes import as_number, build_sig, collapse_null_flavors, is_informative
from harmonia.functions.dates import EVENT_SENTINEL, midnight_of, normalize_date, normalize_datetime
from harmonia.functions.valuesets import recode
from harmonia.operators.eras import last_covered_day
from harmonia.operators.keys import OwnIds, resolve_optional, resolve_own, resolve_required
from harmonia.schemas import TARGETS, conform


#: Doses a day for the order frequencies that name a fixed number.
DAILY_DOSES = {"01": 1, "05": 1, "06": 1, "10": 1, "02": 2, "03": 3, "04": 4}


def _drug_concepts(df: DataFrame, code: Column, code_type: Column, drug_source: DataFrame,
                   drug_standard: DataFrame) -> DataFrame:
    df = df.withColumn("_code", code).withColumn("_code_type", code_type)
    src = drug_source.select(F.col("concept_code").alias("_code"), F.col("code_type").alias("_code_type"),
                             F.col("source_concept_id").alias("drug_source_concept_id"))
    std = drug_standard.select(F.col("concept_code").alias("_code"), F.col("code_type").alias("_code_type"),
                               F.col("concept_id").alias("drug_concept_id"))
    df = df.join(src, ["_code", "_code_type"], "inner")
    return df.join(std, ["_code", "_code_type"], "left")


def _finish(df: DataFrame, values: dict[str, Column], run_ts: _dt.datetime, mapped_from: str) -> DataFrame:
    keep = [c for c in ("partner", "drug_exposure_id", "person_id", "drug_concept_id", "drug_source_concept_id",
                        "visit_occurrence_id", "provider_id") if c in df.columns]
    out = df.select(*keep, *[v.alias(k) for k, v in values.items()],
                    F.lit(run_ts).cast("timestamp_ntz").alias("updated"),
                    F.col("SOURCE").alias("source"), F.lit(mapped_from).alias("mapped_from"))
    return conform(out, TARGETS["drug_exposure"])


def _dates(start: str, end: str, start_time: str | None = None, end_time: str | None = None) -> dict[str, Column]:
    return {
        "drug_exposure_start_date": normalize_date(start),
        "drug_exposure_start_datetime": normalize_datetime(start, start_time) if start_time else midnight_of(start),
        "drug_exposure_end_date": normalize_date(end),
        "drug_exposure_end_datetime": normalize_datetime(end, end_time) if end_time else midnight_of(end),
        "verbatim_end_date": normalize_date(end),
    }


def drug_from_prescribing(prescribing: DataFrame, ids_person: DataFrame, ids_prescribing: OwnIds,
                          ids_visit: DataFrame, ids_provider: DataFrame, drug_source: DataFrame,
                          drug_standard: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    df = resolve_own(prescribing, ids_prescribing, ["PRESCRIBINGID"], "omop_id", "drug_exposure_id")
    df = resolve_required(df, ids_person, "PATID", "PATID", "person_id", "person_id")
    df = _drug_concepts(df, F.col("RXNORM_CUI"), F.lit("RX"), drug_source, drug_standard)
    df = resolve_optional(df, ids_visit, "ENCOUNTERID", "ENCOUNTERID", "visit_occurrence_id", "visit_occurrence_id")
    df = resolve_optional(df, ids_provider, "RX_PROVIDERID", "PROVIDERID", "provider_id", "provider_id")
    values = {
        **_dates("RX_START_DATE", "RX_END_DATE"),
        "drug_type_concept_id": F.lit(32833),
        "refills": as_number("RX_REFILLS"),
        "quantity": as_number("RX_QUANTITY"),
        "days_supply": as_number("RX_DAYS_SUPPLY"),
        "sig": build_sig("RX_FREQUENCY", "RAW_RX_MED_NAME"),
        "route_concept_id": recode("RX_ROUTE", "route"),
        "route_source_value": F.col("RX_ROUTE"),
        "drug_source_value": F.col("RXNORM_CUI"),
        "dose_unit_source_value": F.col("RX_DOSE_ORDERED_UNIT"),
    }
    return _finish(df, values, run_ts, "PRESCRIBING")


def prescribed_doses(prescribing: DataFrame, ids_person: DataFrame, ids_prescribing: OwnIds, drug_source: DataFrame,
                     drug_standard: DataFrame) -> DataFrame:
    """The daily dose of each prescription, its unit and the days it covers.

    Orders without a standard drug, a known start, a dose above zero, a unit or a frequency with a
    fixed number of doses a day are left out.
    """
    df = resolve_own(prescribing, ids_prescribing, ["PRESCRIBINGID"], "omop_id", "drug_exposure_id")
    df = resolve_required(df, ids_person, "PATID", "PATID", "person_id", "person_id")
    df = _drug_concepts(df, F.col("RXNORM_CUI"), F.lit("RX"), drug_source, drug_standard)
    times = F.lit(None).cast("int")
    for frequency, n in DAILY_DOSES.items():
        times = F.when(F.col("RX_FREQUENCY") == frequency, n).otherwise(times)
    start, dose = normalize_date("RX_START_DATE"), as_number("RX_DOSE_ORDERED")
    usable = (F.col("drug_concept_id").isNotNull() & (start != F.lit(EVENT_SENTINEL)) & (dose > 0) & (dose < float("inf"))
              & is_informative("RX_DOSE_ORDERED_UNIT") & times.isNotNull())
    return df.where(usable).select(
        "partner", "person_id", "drug_concept_id", F.col("RX_DOSE_ORDERED_UNIT").alias("unit_source_value"), "drug_exposure_id", start.alias("start"),
        last_covered_day(start, normalize_date("RX_END_DATE"), as_number("RX_DAYS_SUPPLY"), F.lit(True)).alias("end"),
        (dose * times).alias("daily_dose"))


def drug_from_med_admin(med_admin: DataFrame, ids_person: DataFrame, ids_med_admin: OwnIds,
                        ids_visit: DataFrame, ids_provider: DataFrame, drug_source: DataFrame,
                        drug_standard: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    df = resolve_own(med_admin, ids_med_admin, ["MEDADMINID"], "omop_id", "drug_exposure_id")
    df = resolve_required(df, ids_person, "PATID", "PATID", "person_id", "person_id")
    df = _drug_concepts(df, F.col("MEDADMIN_CODE"), collapse_null_flavors("MEDADMIN_TYPE"), drug_source,
                        drug_standard)
    df = resolve_optional(df, ids_visit, "ENCOUNTERID", "ENCOUNTERID", "visit_occurrence_id", "visit_occurrence_id")
    df = resolve_optional(df, ids_provider, "MEDADMIN_PROVIDERID", "PROVIDERID", "provider_id", "provider_id")
    values = {
        **_dates("MEDADMIN_START_DATE", "MEDADMIN_STOP_DATE", "MEDADMIN_START_TIME", "MEDADMIN_STOP_TIME"),
        "drug_type_concept_id": F.lit(32830),
        # The administered dose is published in days_supply, as the model's consumers expect.
        "days_supply": as_number("MEDADMIN_DOSE_ADMIN"),
        "route_concept_id": recode("MEDADMIN_ROUTE", "route"),
        "route_source_value": F.col("MEDADMIN_ROUTE"),
        "drug_source_value": F.col("MEDADMIN_CODE"),
        "dose_unit_source_value": F.col("MEDADMIN_DOSE_ADMIN_UNIT"),
    }
    return _finish(df, values, run_ts, "MED_ADMIN")


def drug_from_dispensing(dispensing: DataFrame, ids_person: DataFrame, ids_dispensing: OwnIds,
                         drug_source: DataFrame, drug_standard: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    df = resolve_own(dispensing, ids_dispensing, ["DISPENSINGID"], "omop_id", "drug_exposure_id")
    df = resolve_required(df, ids_person, "PATID", "PATID", "person_id", "person_id")
    df = _drug_concepts(df, F.col("NDC"), F.lit("ND"), drug_source, drug_standard)
    values = {
        **_dates("DISPENSE_DATE", "DISPENSE_DATE"),
        "drug_type_concept_id": F.lit(32825),
        "quantity": as_number("DISPENSE_AMT"),
        "days_supply": as_number("DISPENSE_SUP"),
        "route_concept_id": recode("DISPENSE_ROUTE", "route"),
        "route_source_value": F.col("DISPENSE_ROUTE"),
        "drug_source_value": F.col("NDC"),
        "dose_unit_source_value": F.col("RAW_DISPENSE_DOSE_DISP_UNIT"),
    }
    return _finish(df, values, run_ts, "DISPENSING")


def drug_from_immunization(immunization: DataFrame, ids_person: DataFrame, ids_immunization: OwnIds,
                           ids_visit: DataFrame, ids_provider: DataFrame, drug_source: DataFrame,
                           drug_standard: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    df = resolve_own(immunization, ids_immunization, ["IMMUNIZATIONID"], "omop_id", "drug_exposure_id")
    df = resolve_required(df, ids_person, "PATID", "PATID", "person_id", "person_id")
    df = _drug_concepts(df, F.col("VX_CODE"), collapse_null_flavors("VX_CODE_TYPE"), drug_source, drug_standard)
    df = resolve_optional(df, ids_visit, "ENCOUNTERID", "ENCOUNTERID", "visit_occurrence_id", "visit_occurrence_id")
    df = resolve_optional(df, ids_provider, "VX_PROVIDERID", "PROVIDERID", "provider_id", "provider_id")
    values = {
        **_dates("VX_ADMIN_DATE", "VX_ADMIN_DATE"),
        "drug_type_concept_id": recode("VX_SOURCE", "immunization_type"),
        "quantity": as_number("VX_DOSE"),
        "lot_number": F.col("VX_LOT_NUM"),
        "route_concept_id": recode("VX_ROUTE", "route"),
        "route_source_value": F.col("VX_ROUTE"),
        "drug_source_value": F.col("VX_CODE"),
        "dose_unit_source_value": F.col("VX_DOSE_UNIT"),
    }
    return _finish(df, values, run_ts, "IMMUNIZATION")
