"""Ready-made queries: each takes (spark, root) and returns a DataFrame over the tables in root.

``root`` holds one Parquet table per source and vocabulary table (``root/<name>.parquet`` or
``root/<name>/``). The run timestamp stamped into ``updated`` is read from the session
setting ``harmonia.run_timestamp`` (ISO text) and defaults to the start of the current day,
so that every query of one day's run stamps the same value.
"""

from __future__ import annotations

import datetime as _dt
from collections import ChainMap
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from harmonia.operators import drugs as D
from harmonia.operators import eras as E
from harmonia.operators import extracts as S
from harmonia.operators import reports as R
from harmonia.operators import timelines as L
from harmonia.operators import incidence as I
from harmonia.operators.ancestors import concept_ancestor as _concept_ancestor
from harmonia.operators.keys import append_extra_columns as _append_extra_columns
from harmonia.plans.context import Conversion
from harmonia.plans.storage import stored
from harmonia.functions.dates import split_timestamp, standardize_mixed_date
from harmonia.sources.tables import TableSet, combined_extracts

RUN_TIMESTAMP_SETTING = "harmonia.run_timestamp"


def run_timestamp(spark: SparkSession) -> _dt.datetime:
    value = spark.conf.get(RUN_TIMESTAMP_SETTING, None)
    if value:
        return _dt.datetime.fromisoformat(value)
    today = _dt.date.today()
    return _dt.datetime(today.year, today.month, today.day)


def conversion(spark: SparkSession, root: str) -> Conversion:
    return Conversion(spark, TableSet(spark, root), run_timestamp=run_timestamp(spark))


def routed_conversion(spark: SparkSession, root: str) -> Conversion:
    """The conversion with its routing map stored, for tables of routed events."""
    conv = conversion(spark, root)
    return Conversion(spark, conv.sources, conv.run_ts, conv.partners, {"routing_map": stored(conv.routing_map, "routing-map")})


def full_conversion(spark: SparkSession, root: str) -> Conversion:
    """The conversion with the further extracts too: medications, findings, enrollment, death and release."""
    tables = TableSet(spark, root)
    return Conversion(spark, ChainMap(combined_extracts(tables), tables), run_timestamp=run_timestamp(spark))


# Crosswalks -----------------------------------------------------------------------------
def ids_person(spark, root): return conversion(spark, root).ids_person
def ids_provider(spark, root): return conversion(spark, root).ids_provider
def ids_care_site(spark, root): return conversion(spark, root).ids_care_site
def ids_visit(spark, root): return conversion(spark, root).ids_visit
def ids_location(spark, root): return conversion(spark, root).ids_location
def patient_location(spark, root): return conversion(spark, root).patient_location
def ids_address(spark, root): return conversion(spark, root).ids_address
def ids_diagnosis(spark, root): return conversion(spark, root).ids_diagnosis
def ids_procedures(spark, root): return conversion(spark, root).ids_procedures
def ids_lab_result(spark, root): return conversion(spark, root).ids_lab_result
def ids_lab_procedure(spark, root): return conversion(spark, root).ids_lab_procedure
def ids_specimen(spark, root): return conversion(spark, root).ids_specimen
def ids_vital(spark, root): return conversion(spark, root).ids_vital
def ids_prescribing(spark, root): return conversion(spark, root).ids_prescribing
def ids_death_cause(spark, root): return conversion(spark, root).ids_death_cause


# Concept maps ---------------------------------------------------------------------------
def source_concept_map(spark, root): return conversion(spark, root).source_concept_map
def condition_standard_map(spark, root): return conversion(spark, root).condition_standard_map
def drug_standard_map(spark, root): return conversion(spark, root).standard_map("Drug")
def measurement_standard_map(spark, root): return conversion(spark, root).standard_map("Measurement")
def observation_standard_map(spark, root): return conversion(spark, root).standard_map("Observation")
def procedure_standard_map(spark, root): return conversion(spark, root).standard_map("Procedure")
def specialty_source_map(spark, root): return conversion(spark, root).specialty_source_map
def specialty_standard_map(spark, root): return conversion(spark, root).specialty_standard_map


# Entity tables --------------------------------------------------------------------------
def person(spark, root): return conversion(spark, root).person
def omop_provider(spark, root): return conversion(spark, root).provider
def location(spark, root): return conversion(spark, root).location
def care_site(spark, root): return conversion(spark, root).care_site
def visit_occurrence(spark, root): return conversion(spark, root).visit_occurrence
def specimen(spark, root): return conversion(spark, root).specimen
def drug_exposure_from_prescribing(spark, root): return conversion(spark, root).drug_exposure_from_prescribing


# Staged events and routing --------------------------------------------------------------
def events_lab_result(spark, root): return conversion(spark, root).events_lab_result
def events_lab_procedure(spark, root): return conversion(spark, root).events_lab_procedure
def events_procedure(spark, root): return conversion(spark, root).events_procedure
def events_diagnosis(spark, root): return conversion(spark, root).events_diagnosis
def events_vital(spark, root): return conversion(spark, root).events_vital
def events_death_cause(spark, root): return conversion(spark, root).events_death_cause
def condition_occurrence(spark, root): return routed_conversion(spark, root).routed_table("condition_occurrence")
def procedure_occurrence(spark, root): return routed_conversion(spark, root).routed_table("procedure_occurrence")
def measurement(spark, root): return routed_conversion(spark, root).routed_table("measurement")
def observation(spark, root): return routed_conversion(spark, root).routed_table("observation")


# Supplementary tables -------------------------------------------------------------------
def demographic_supplementary(spark, root): return conversion(spark, root).supplementary("demographic_supplementary")
def encounter_supplementary(spark, root): return conversion(spark, root).supplementary("encounter_supplementary")
def diagnosis_supplementary(spark, root): return conversion(spark, root).supplementary("diagnosis_supplementary")
def procedures_supplementary(spark, root): return conversion(spark, root).supplementary("procedures_supplementary")
def lab_result_cm_supplementary(spark, root): return conversion(spark, root).supplementary("lab_result_cm_supplementary")
def prescribing_supplementary(spark, root): return conversion(spark, root).supplementary("prescribing_supplementary")
def death_cause_supplementary(spark, root): return conversion(spark, root).supplementary("death_cause_supplementary")
def provider_supplementary(spark, root): return conversion(spark, root).supplementary("provider_supplementary")
def vital_supplementary(spark, root): return conversion(spark, root).supplementary("vital_supplementary")
def lds_address_history_supplementary(spark, root):
    return conversion(spark, root).supplementary("lds_address_history_supplementary")


# Extracts -------------------------------------------------------------------------------
def partner_extract_blm_diagnoses(spark, root):
    """Diagnosis rows labelled with site code BLM, whichever partner delivered them."""
    return S.partner_extract(TableSet(spark, root)["diagnosis"], "BLM")


def distinct_facilities(spark, root): return S.distinct_facilities(TableSet(spark, root)["encounter"])
def list_partners(spark, root): return S.list_partners(TableSet(spark, root)["demographic"])


def append_extra_columns(spark, root):
    """The diagnosis crosswalk widened with every diagnosis column, joined back on DIAGNOSISID."""
    conv = conversion(spark, root)
    return _append_extra_columns(conv.ids_diagnosis, conv.src("diagnosis"), "DIAGNOSISID", "DIAGNOSISID")


def standardize_result_dates(spark, root):
    """Lab result dates written in any declared layout, as proper dates."""
    return TableSet(spark, root)["lab_result_cm"].select(
        "partner", "LAB_RESULT_CM_ID", "RESULT_DATE", standardize_mixed_date("RESULT_DATE").alias("standard_date"))


def split_admit_timestamps(spark, root):
    """Encounter admit dates that carry a time, split into date and time."""
    parts = split_timestamp("ADMIT_DATE")
    return TableSet(spark, root)["encounter"].select(
        "partner", "ENCOUNTERID", "ADMIT_DATE", parts["date"].alias("event_date"), parts["time"].alias("event_time"))


# Reports --------------------------------------------------------------------------------
def condition_counts_by_partner(spark, root):
    return R.condition_counts_by_partner(routed_conversion(spark, root).routed_table("condition_occurrence"))


def routing_summary(spark, root): return R.routing_summary(routed_conversion(spark, root).routed_events)


def approx_patients_per_concept(spark, root):
    return R.approx_patients_per_concept(routed_conversion(spark, root).routed_table("measurement"))


def date_quality_report(spark, root): return R.date_quality_report(TableSet(spark, root))
def orphan_reference_report(spark, root): return R.orphan_reference_report(TableSet(spark, root))


def unmapped_codes_report(spark, root):
    conv = conversion(spark, root)
    return R.unmapped_codes_report(conv.all_events, conv.source_concept_map)


def standard_map_coverage(spark, root):
    conv = conversion(spark, root)
    maps = {d: conv.standard_map(d) for d in ("Drug", "Measurement", "Observation", "Procedure")}
    return R.standard_map_coverage(conv.src("concept"), conv.source_concept_map, maps | {"Condition": conv.condition_standard_map})


# Jobs -----------------------------------------------------------------------------------
def build_crosswalks(spark, root):
    """Build, check and store every crosswalk and concept map in a new folder of the shared
    checkpoint folder; returns the stored crosswalk sizes per partner."""
    from harmonia.plans import jobs
    from harmonia.plans.storage import run_dir
    return jobs.build_crosswalks(conversion(spark, root), run_dir(spark, "crosswalks"))


def convert_all(spark, root):
    """Build and store the crosswalks, then convert every table from the stored ones; returns
    the rows written per table and partner."""
    from harmonia.plans import jobs
    from harmonia.plans.storage import run_dir
    maps_dir = run_dir(spark, "crosswalks")
    conv = conversion(spark, root)
    jobs.build_crosswalks(conv, maps_dir)
    stored = Conversion(spark, conv.sources, conv.run_ts, conv.partners, jobs.stored_mappings(spark, maps_dir))
    return jobs.convert_all(stored, run_dir(spark, "omop"))


def write_chunked_extract(spark, root, table: str = "lab_result_cm", max_rows: int = 50_000):
    """Write a table as headed TSV files of at most ``max_rows`` rows each, in a new folder of the
    shared checkpoint folder; returns (file_name, rows) read back from each file."""
    from harmonia.plans.storage import run_dir
    from harmonia.sources.delimited import chunk_sizes, write_chunked
    path = run_dir(spark, f"extract-{table}")
    write_chunked(TableSet(spark, root)[table], path, max_rows)
    return chunk_sizes(spark, path)


def pseudonymize_patients(spark, root, secret: str):
    """One-way partner-specific patient tokens for every patient of demographic or diagnosis."""
    tables = TableSet(spark, root)
    return S.pseudonymize_ids([tables["demographic"], tables["diagnosis"]], secret)


def land_source_extracts(spark, extract_root, out_root, tables):
    from harmonia.plans import jobs
    return jobs.land_source_extracts(spark, extract_root, out_root, tables)


def land_vocabulary(spark, export_root, out_root):
    from harmonia.plans import jobs
    return jobs.land_vocabulary(spark, export_root, out_root)


def measurement_value_profile(spark, root):
    return R.measurement_value_profile(routed_conversion(spark, root).routed_table("measurement"))


def visit_type_summary(spark, root):
    return R.visit_type_summary(conversion(spark, root).visit_occurrence)


# Further extracts -----------------------------------------------------------------------
def ids_further_sources(spark, root):
    """One id for each record of the condition, medication and observation extracts, each stored as a crosswalk."""
    from harmonia.plans import jobs
    from harmonia.plans.storage import run_dir
    conv = full_conversion(spark, root)
    keys = {"condition": "CONDITIONID", "med_admin": "MEDADMINID", "dispensing": "DISPENSINGID",
            "immunization": "IMMUNIZATIONID", "obs_clin": "OBSCLINID", "obs_gen": "OBSGENID"}
    crosswalks = jobs.store_crosswalks(conv, [f"ids_{name}" for name in keys], run_dir(spark, "further-crosswalks"))
    return reduce(DataFrame.unionByName, [
        crosswalks[f"ids_{name}"].select(F.lit(name).alias("source_table"), "partner", F.col(key).alias("source_id"), "omop_id")
        for name, key in keys.items()])


def events_condition(spark, root): return full_conversion(spark, root).events_condition
def events_obs_clin(spark, root): return full_conversion(spark, root).events_obs_clin
def events_obs_gen(spark, root): return full_conversion(spark, root).events_obs_gen
def drug_exposure_all_sources(spark, root): return full_conversion(spark, root).drug_exposure
def observation_period(spark, root): return full_conversion(spark, root).observation_period
def death(spark, root): return full_conversion(spark, root).death
def cdm_source(spark, root): return full_conversion(spark, root).cdm_source


def route_further_events(spark, root):
    """Reported conditions and observations in every domain that their code belongs to, stored per domain."""
    from harmonia.plans import jobs
    from harmonia.plans.storage import run_dir
    routed = jobs.route_sources(full_conversion(spark, root), ("condition", "obs_clin", "obs_gen"), run_dir(spark, "further-events"))
    return routed.select(
        F.col("domain").alias("domain_id"), "partner", "common_id", "person_id", F.col("routed_concept_id").alias("concept_id"),
        F.col("routed_source_concept_id").alias("source_concept_id"), "event_start_date", "event_end_date",
        "common_data_source_value", "pcornet_code_type", "value_as_number", "value_as_string", "value_as_concept_id",
        "visit_occurrence_id", "mapped_from")


def condition_supplementary(spark, root): return full_conversion(spark, root).supplementary("condition_supplementary")
def obs_clin_supplementary(spark, root): return full_conversion(spark, root).supplementary("obs_clin_supplementary")
def obs_gen_supplementary(spark, root): return full_conversion(spark, root).supplementary("obs_gen_supplementary")
def dispensing_supplementary(spark, root): return full_conversion(spark, root).supplementary("dispensing_supplementary")
def med_admin_supplementary(spark, root): return full_conversion(spark, root).supplementary("med_admin_supplementary")
def immunization_supplementary(spark, root): return full_conversion(spark, root).supplementary("immunization_supplementary")
def death_supplementary(spark, root): return full_conversion(spark, root).supplementary("death_supplementary")


# Eras and timelines -----------------------------------------------------------------------
def condition_era(spark, root):
    """Continuous spells of each patient's conditions."""
    conv = routed_conversion(spark, root)
    occurrences = conv.routed_table("condition_occurrence").select(
        "partner", "person_id", "condition_concept_id", "condition_occurrence_id", "condition_start_date", "condition_end_date")
    return E.condition_era(stored(occurrences, "condition-occurrence"), conv.partners)


def drug_era(spark, root):
    """Continuous treatment spells of each patient, from all sources of drug exposures."""
    conv = full_conversion(spark, root)
    exposures = conv.drug_exposure.select("partner", "person_id", "drug_concept_id", "drug_exposure_id", "drug_exposure_start_date",
                                          "drug_exposure_end_date", "days_supply", "mapped_from")
    return E.drug_era(stored(exposures, "drug-exposure"), conv.partners)


def dose_era(spark, root):
    """Spans in which a patient takes a constant daily dose, from prescriptions."""
    conv = conversion(spark, root)
    doses = D.prescribed_doses(conv.src("prescribing"), conv.ids_person, conv.own_ids("ids_prescribing"), conv.standard_source("Drug"),
                               conv.standard_map("Drug"))
    return E.dose_era(doses, conv.partners)


def record_timing_report(spark, root):
    """Records dated before birth, after death or outside enrollment, per site and fact table."""
    return L.record_timing_report(full_conversion(spark, root).sources)


def visit_home_location(spark, root):
    """Where each patient lived at the time of each visit."""
    conv = conversion(spark, root)
    visits = conv.visit_occurrence.select("partner", "visit_occurrence_id", "person_id", "visit_start_date")
    return L.visit_home_location(stored(visits, "visits"), conv.src("lds_address_history"), conv.ids_person, conv.ids_location)


def inferred_visits(spark, root):
    """Clinical events that name no delivered visit, with the visit during which they happened, if any."""
    conv = conversion(spark, root)
    columns = ["partner", "mapped_from", "common_id", "person_id", "event_start_date", "visit_occurrence_id"]
    unlinked = stored(conv.all_events.where("visit_occurrence_id is null").select(*columns), "events-without-visit")
    visits = conv.visit_occurrence.select("partner", "person_id", "visit_occurrence_id", "visit_start_date", "visit_end_date")
    return L.infer_visits(unlinked, visits)


def condition_incidence(spark, root, first_year: int = 2015, last_year: int = 2024):
    """New cases of every condition per site and year, against the time patients were observed."""
    conv = full_conversion(spark, root)
    core = routed_conversion(spark, root)
    spans = stored(I.observed_spans(conv.src("enrollment"), core.ids_person, first_year, last_year), "observed-spans")
    onsets = core.routed_table("condition_occurrence").select("partner", "person_id", "condition_concept_id", "condition_start_date")
    return I.condition_incidence(stored(onsets, "condition-onsets"), spans)


def inpatient_stays(spark, root):
    """Hospital stays, with readmissions within 30 days."""
    conv = conversion(spark, root)
    return L.inpatient_stays(conv.src("encounter"), conv.ids_person)


def concept_ancestor(spark, root):
    """The vocabulary's ancestor table."""
    tables = TableSet(spark, root)
    return _concept_ancestor(tables["concept"], tables["concept_relationship"])
