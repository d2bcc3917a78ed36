"""Entity tables: person, provider, location, care site, visit, period, specimen, death."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions.dates import midnight_of, normalize_date, parse_date, split_birth_date
from harmonia.functions.ids import mint_ids
from harmonia.functions.valuesets import recode
from harmonia.operators.crosswalks import ENROLLMENT_KEY, OFFSETS
from harmonia.operators.keys import resolve_optional, resolve_required
from harmonia.schemas import TARGETS, conform


def _lineage(run_ts: _dt.datetime, mapped_from: str, source: Column | None = None) -> list[Column]:
    return [
        F.lit(run_ts).cast("timestamp_ntz").alias("updated"),
        (source if source is not None else F.col("SOURCE")).alias("source"),
        F.lit(mapped_from).alias("mapped_from"),
    ]


def person(demographic: DataFrame, ids_person: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """One row per delivered patient row, with recoded sex, race and ethnicity."""
    df = resolve_required(demographic, ids_person, "PATID", "PATID", "person_id", "person_id")
    birth = split_birth_date("BIRTH_DATE")
    out = df.select(
        "partner", "person_id",
        recode("SEX", "gender").alias("gender_concept_id"),
        birth["year_of_birth"].alias("year_of_birth"),
        birth["month_of_birth"].alias("month_of_birth"),
        birth["day_of_birth"].alias("day_of_birth"),
        birth["birth_datetime"].alias("birth_datetime"),
        recode("RACE", "race").alias("race_concept_id"),
        recode("HISPANIC", "ethnicity").alias("ethnicity_concept_id"),
        F.col("PATID").alias("person_source_value"),
        F.col("SEX").alias("gender_source_value"),
        recode("SEX", "gender_source").alias("gender_source_concept_id"),
        F.col("RACE").alias("race_source_value"),
        recode("RACE", "race_source").alias("race_source_concept_id"),
        F.col("HISPANIC").alias("ethnicity_source_value"),
        recode("HISPANIC", "ethnicity_source").alias("ethnicity_source_concept_id"),
        *_lineage(run_ts, "DEMOGRAPHIC"),
    )
    return conform(out, TARGETS["person"])


def provider(provider_rows: DataFrame, ids_provider: DataFrame, specialty_standard: DataFrame,
             specialty_source: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Providers with both specialty maps left-joined on the primary specialty code."""
    df = resolve_required(provider_rows, ids_provider, "PROVIDERID", "PROVIDERID", "provider_id", "provider_id")
    std = specialty_standard.select(F.col("concept_code").alias("PROVIDER_SPECIALTY_PRIMARY"),
                                    "specialty_concept_id")
    src = specialty_source.select(F.col("concept_code").alias("PROVIDER_SPECIALTY_PRIMARY"),
                                  "specialty_source_concept_id")
    df = df.join(std, "PROVIDER_SPECIALTY_PRIMARY", "left").join(src, "PROVIDER_SPECIALTY_PRIMARY", "left")
    out = df.select(
        "partner", "provider_id",
        F.col("PROVIDER_NPI").alias("npi"),
        "specialty_concept_id",
        recode("PROVIDER_SEX", "gender").alias("gender_concept_id"),
        F.col("PROVIDERID").alias("provider_source_value"),
        F.col("PROVIDER_SPECIALTY_PRIMARY").alias("specialty_source_value"),
        "specialty_source_concept_id",
        F.col("PROVIDER_SEX").alias("gender_source_value"),
        recode("PROVIDER_SEX", "gender_source").alias("gender_source_concept_id"),
        *_lineage(run_ts, "PROVIDER"),
    )
    return conform(out, TARGETS["provider"])


def address_locations(lds_address_history: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    """One location per (partner, address zip), NULL being one zip, with the greatest city,
    state, county and SOURCE of the group each taken on its own."""
    rows = lds_address_history.select("partner", F.col("ADDRESS_ZIP5").alias("zip"),
                                      "ADDRESS_CITY", "ADDRESS_STATE", "ADDRESS_COUNTY", "SOURCE")
    return mint_ids(rows, ["zip"], "location_id", partners, OFFSETS["address_location"], extra_aggs=[
        F.max("ADDRESS_CITY").alias("city"),
        F.max("ADDRESS_STATE").alias("state"),
        F.max("ADDRESS_COUNTY").alias("county"),
        F.max("SOURCE").alias("source"),
    ])


def location(ids_location: DataFrame, address_locs: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Facility-zip locations and address-zip locations; a zip seen in both appears twice."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    facility = ids_location.select("partner", "location_id", "zip", F.col("source"),
                                   ts.alias("updated"), F.lit("ENCOUNTER").alias("mapped_from"))
    address = address_locs.select("partner", "location_id", "city", "state", "zip", "county", "source",
                                  ts.alias("updated"), F.lit("LDS_ADDRESS_HISTORY").alias("mapped_from"))
    spec = TARGETS["location"]
    return conform(facility, spec).unionByName(conform(address, spec))


def care_site(encounter: DataFrame, ids_care_site: DataFrame, ids_location: DataFrame,
              run_ts: _dt.datetime) -> DataFrame:
    """One row per (facility, facility location) with its place of service.

    Encounters are combined per facility and zip before the joins, which then see few rows.
    """
    places = encounter.groupBy("partner", "FACILITYID", "FACILITY_LOCATION").agg(
        F.max(recode("FACILITY_TYPE", "place_of_service").cast("string")).alias("_pos_text"),
        F.max("FACILITY_TYPE").alias("_type"),
        F.max("SOURCE").alias("_source"),
    )
    df = resolve_required(places, ids_care_site, "FACILITYID", "FACILITYID", "care_site_id", "care_site_id")
    df = resolve_optional(df, ids_location.where(F.col("zip").isNotNull()), "FACILITY_LOCATION", "zip",
                          "location_id", "location_id")
    grouped = df.groupBy("partner", "care_site_id", "location_id").agg(
        F.max("FACILITYID").alias("care_site_name"),
        F.max("_pos_text").alias("_pos_text"),
        F.max("_type").alias("place_of_service_source_value"),
        F.max("_source").alias("source"),
    )
    out = grouped.select(
        "partner", "care_site_id", "care_site_name",
        F.col("_pos_text").cast("int").alias("place_of_service_concept_id"),
        "location_id",
        F.col("care_site_name").alias("care_site_source_value"),
        "place_of_service_source_value",
        F.lit(run_ts).cast("timestamp_ntz").alias("updated"),
        "source",
        F.lit("ENCOUNTER").alias("mapped_from"),
    )
    return conform(out, TARGETS["care_site"])


def visit_occurrence(encounter: DataFrame, ids_person: DataFrame, ids_visit: DataFrame,
                     ids_provider: DataFrame, ids_care_site: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    df = resolve_required(encounter, ids_person, "PATID", "PATID", "person_id", "person_id")
    df = resolve_required(df, ids_visit, "ENCOUNTERID", "ENCOUNTERID", "visit_occurrence_id", "visit_occurrence_id")
    df = resolve_optional(df, ids_provider, "PROVIDERID", "PROVIDERID", "provider_id", "provider_id")
    df = resolve_optional(df, ids_care_site, "FACILITYID", "FACILITYID", "care_site_id", "care_site_id")
    visit_concept = recode("ENC_TYPE", "enc_type_to_visit")
    out = df.select(
        "partner", "visit_occurrence_id", "person_id",
        visit_concept.alias("visit_concept_id"),
        normalize_date("ADMIT_DATE").alias("visit_start_date"),
        midnight_of("ADMIT_DATE").alias("visit_start_datetime"),
        normalize_date("DISCHARGE_DATE").alias("visit_end_date"),
        midnight_of("DISCHARGE_DATE").alias("visit_end_datetime"),
        F.lit(32035).alias("visit_type_concept_id"),
        "provider_id", "care_site_id",
        F.col("ENC_TYPE").alias("visit_source_value"),
        visit_concept.alias("visit_source_concept_id"),
        recode("ADMITTING_SOURCE", "admitting_source_to_admitting_source").alias("admitting_source_concept_id"),
        F.col("ADMITTING_SOURCE").alias("admitting_source_value"),
        recode("DISCHARGE_STATUS", "discharge_status_to_discharge").alias("discharge_to_concept_id"),
        F.col("DISCHARGE_STATUS").alias("discharge_to_source_value"),
        *_lineage(run_ts, "ENCOUNTER"),
    )
    return conform(out, TARGETS["visit_occurrence"])


def specimen(lab: DataFrame, ids_person: DataFrame, ids_specimen: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    df = resolve_required(lab, ids_person, "PATID", "PATID", "person_id", "person_id")
    df = resolve_required(df, ids_specimen, "LAB_RESULT_CM_ID", "LAB_RESULT_CM_ID", "specimen_id", "specimen_id")
    zero = F.lit(0)
    out = df.select(
        "partner", "specimen_id", "person_id",
        recode("SPECIMEN_SOURCE", "specimen_to_specimen").alias("specimen_concept_id"),
        zero.alias("specimen_type_concept_id"),
        normalize_date("SPECIMEN_DATE").alias("specimen_date"),
        midnight_of("SPECIMEN_DATE").alias("specimen_datetime"),
        zero.alias("unit_concept_id"),
        zero.alias("anatomic_site_concept_id"),
        zero.alias("disease_status_concept_id"),
        F.col("LAB_RESULT_CM_ID").alias("specimen_source_id"),
        F.col("SPECIMEN_SOURCE").alias("specimen_source_value"),
        *_lineage(run_ts, "LAB_RESULT_CM"),
    )
    return conform(out, TARGETS["specimen"])


def observation_period(enrollment: DataFrame, ids_person: DataFrame, ids_enrollment: DataFrame,
                       run_ts: _dt.datetime) -> DataFrame:
    """Enrollment periods as observation periods; overlapping periods are not merged.

    Both crosswalks grow with the periods. By its compressed files Spark can take millions of patients for
    a small table and send it whole to every task, so these are joined by sorting.
    """
    df = resolve_required(enrollment, ids_person.hint("merge"), "PATID", "PATID", "person_id", "person_id")
    o = ids_enrollment.hint("merge").select(*[F.col(c).alias(f"_o_{c}") for c in ["partner", *ENROLLMENT_KEY]],
                              F.col("omop_id").alias("observation_period_id"))
    cond = F.col("partner") == F.col("_o_partner")
    for c in ENROLLMENT_KEY:
        cond = cond & df[c].eqNullSafe(F.col(f"_o_{c}"))
    df = df.join(o, cond, "inner")
    out = df.select(
        "partner", "observation_period_id", "person_id",
        normalize_date("ENR_START_DATE").alias("observation_period_start_date"),
        normalize_date("ENR_END_DATE").alias("observation_period_end_date"),
        recode("ENR_BASIS", "period_type").alias("period_type_concept_id"),
        *_lineage(run_ts, "enrollment"),
    )
    return conform(out, TARGETS["observation_period"])


def death(death_rows: DataFrame, death_cause: DataFrame, ids_person: DataFrame,
          condition_source: DataFrame, condition_standard: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Deaths with their stated causes; cause concepts are matched on the code alone."""
    df = resolve_required(death_rows, ids_person, "PATID", "PATID", "person_id", "person_id")
    causes = death_cause.select("partner", "PATID", F.col("DEATH_CAUSE").alias("cause_source_value"),
                                "DEATH_CAUSE_SOURCE")
    df = df.join(causes, ["partner", "PATID"], "left")
    src = condition_source.select(F.col("concept_code").alias("cause_source_value"),
                                  F.col("source_concept_id").alias("cause_source_concept_id"))
    std = condition_standard.select(F.col("concept_code").alias("cause_source_value"),
                                    F.col("concept_id").alias("cause_concept_id"))
    df = df.join(src, "cause_source_value", "left").join(std, "cause_source_value", "left")
    out = df.select(
        "partner", "person_id",
        normalize_date("DEATH_DATE").alias("death_date"),
        midnight_of("DEATH_DATE").alias("death_datetime"),
        recode("DEATH_CAUSE_SOURCE", "death_cause_to_death_type").alias("death_type_concept_id"),
        "cause_concept_id", "cause_source_value", "cause_source_concept_id",
        *_lineage(run_ts, "DEATH"),
    )
    return conform(out, TARGETS["death"])


CDM_REFERENCE = "https://ohdsi.github.io/CommonDataModel/cdm54"


def cdm_source(harvest: DataFrame, vocabulary: DataFrame, run_ts: _dt.datetime,
               holder: str = "", description: str = "") -> DataFrame:
    """One row per HARVEST row, with the vocabulary version from its ``None`` row."""
    version = vocabulary.where(F.col("vocabulary_id") == "None").select(F.max("vocabulary_version"))
    df = harvest.withColumn("vocabulary_version", version.scalar())
    out = df.select(
        "partner",
        F.col("DATAMART_NAME").alias("cdm_source_name"),
        F.col("DATAMARTID").alias("cdm_source_abbreviation"),
        F.lit(holder).alias("cdm_holder"),
        F.lit(description).alias("source_description"),
        F.lit(CDM_REFERENCE).alias("cdm_etl_reference"),
        parse_date("REFRESH_ENCOUNTER_DATE").alias("source_release_date"),
        F.lit(run_ts.date()).alias("cdm_release_date"),
        F.lit("CDM v5.4.0").alias("cdm_version"),
        "vocabulary_version",
        F.lit(756265).alias("cdm_version_concept_id"),
        F.lit(run_ts).cast("timestamp_ntz").alias("updated"),
        F.lit("HARVEST").alias("mapped_from"),
    )
    return conform(out, TARGETS["cdm_source"])
