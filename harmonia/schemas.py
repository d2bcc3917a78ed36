"""Schema registry: source columns, the common event and every published table.

Types follow the target model: surrogate ids are bigint, concept ids and birth parts int,
dates date, datetimes and ``updated`` timestamp_ntz, amounts double, everything else text.
Every published DataFrame also carries ``partner`` as its first column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source tables in the PCORnet layout: every column is nullable text.
SOURCE_COLUMNS: dict[str, list[str]] = {
    "demographic": "PATID partner SOURCE BIRTH_DATE BIRTH_TIME SEX SEXUAL_ORIENTATION GENDER_IDENTITY HISPANIC BIOBANK_FLAG RACE PAT_PREF_LANGUAGE_SPOKEN RAW_SEX RAW_SEXUAL_ORIENTATION RAW_GENDER_IDENTITY RAW_HISPANIC RAW_RACE RAW_PAT_PREF_LANGUAGE_SPOKEN".split(),
    "provider": "PROVIDERID partner SOURCE PROVIDER_SEX PROVIDER_SPECIALTY_PRIMARY PROVIDER_NPI PROVIDER_NPI_FLAG RAW_PROVIDER_SPECIALTY_PRIMARY".split(),
    "encounter": "ENCOUNTERID partner SOURCE PATID ADMIT_DATE ADMIT_TIME DISCHARGE_DATE DISCHARGE_TIME PROVIDERID FACILITY_LOCATION ENC_TYPE FACILITYID DISCHARGE_DISPOSITION DISCHARGE_STATUS DRG DRG_TYPE ADMITTING_SOURCE PAYER_TYPE_PRIMARY PAYER_TYPE_SECONDARY FACILITY_TYPE RAW_SITEID RAW_ENC_TYPE RAW_DISCHARGE_DISPOSITION RAW_DISCHARGE_STATUS RAW_DRG_TYPE RAW_ADMITTING_SOURCE RAW_FACILITY_TYPE RAW_PAYER_TYPE_PRIMARY RAW_PAYER_NAME_PRIMARY RAW_PAYER_ID_PRIMARY RAW_PAYER_TYPE_SECONDARY RAW_PAYER_NAME_SECONDARY RAW_PAYER_ID_SECONDARY".split(),
    "diagnosis": "DIAGNOSISID partner SOURCE PATID ENCOUNTERID ENC_TYPE ADMIT_DATE PROVIDERID DX DX_TYPE DX_DATE DX_SOURCE DX_ORIGIN PDX DX_POA RAW_DX RAW_DX_TYPE RAW_DX_SOURCE RAW_PDX RAW_DX_POA".split(),
    "procedure_records": "PROCEDURESID partner SOURCE PATID ENCOUNTERID ENC_TYPE ADMIT_DATE PROVIDERID PX_DATE PX PX_TYPE PX_SOURCE PPX RAW_PX RAW_PX_TYPE RAW_PPX".split(),
    "lab_result_cm": "LAB_RESULT_CM_ID partner SOURCE PATID ENCOUNTERID SPECIMEN_SOURCE LAB_LOINC LAB_LOINC_SOURCE LAB_RESULT_SOURCE PRIORITY RESULT_LOC LAB_PX LAB_PX_TYPE LAB_ORDER_DATE SPECIMEN_DATE SPECIMEN_TIME RESULT_DATE RESULT_TIME RESULT_QUAL RESULT_SNOMED RESULT_NUM RESULT_MODIFIER RESULT_UNIT NORM_RANGE_LOW NORM_MODIFIER_LOW NORM_RANGE_HIGH NORM_MODIFIER_HIGH ABN_IND RAW_LAB_NAME RAW_LAB_CODE RAW_PANEL RAW_RESULT RAW_UNIT RAW_ORDER_DEPT RAW_FACILITY_CODE".split(),
    "vital": "VITALID partner SOURCE PATID ENCOUNTERID MEASURE_DATE MEASURE_TIME VITAL_SOURCE HT WT DIASTOLIC SYSTOLIC ORIGINAL_BMI BP_POSITION SMOKING TOBACCO TOBACCO_TYPE RAW_DIASTOLIC RAW_SYSTOLIC RAW_BP_POSITION RAW_SMOKING RAW_TOBACCO RAW_TOBACCO_TYPE".split(),
    "prescribing": "PRESCRIBINGID partner SOURCE PATID ENCOUNTERID RX_PROVIDERID RX_ORDER_DATE RX_ORDER_TIME RX_START_DATE RX_END_DATE RX_DOSE_ORDERED RX_DOSE_ORDERED_UNIT RX_QUANTITY RX_DOSE_FORM RX_REFILLS RX_DAYS_SUPPLY RX_FREQUENCY RX_PRN_FLAG RX_ROUTE RX_BASIS RXNORM_CUI RX_SOURCE RX_DISPENSE_AS_WRITTEN RAW_RX_MED_NAME RAW_RX_FREQUENCY RAW_RXNORM_CUI RAW_RX_QUANTITY RAW_RX_NDC RAW_RX_DOSE_ORDERED RAW_RX_DOSE_ORDERED_UNIT RAW_RX_ROUTE RAW_RX_REFILLS".split(),
    "lds_address_history": "ADDRESSID partner SOURCE PATID ADDRESS_USE ADDRESS_TYPE ADDRESS_PREFERRED ADDRESS_CITY ADDRESS_STATE ADDRESS_ZIP5 ADDRESS_ZIP9 ADDRESS_COUNTY ADDRESS_PERIOD_START ADDRESS_PERIOD_END".split(),
    "death_cause": "PATID partner SOURCE DEATH_CAUSE DEATH_CAUSE_CODE DEATH_CAUSE_TYPE DEATH_CAUSE_SOURCE DEATH_CAUSE_CONFIDENCE".split(),
    # Sources with no extract in every delivery; their jobs run when the table is given.
    "med_admin": "MEDADMINID partner SOURCE PATID ENCOUNTERID MEDADMIN_PROVIDERID MEDADMIN_START_DATE MEDADMIN_START_TIME MEDADMIN_STOP_DATE MEDADMIN_STOP_TIME MEDADMIN_TYPE MEDADMIN_CODE MEDADMIN_DOSE_ADMIN MEDADMIN_DOSE_ADMIN_UNIT MEDADMIN_ROUTE MEDADMIN_SOURCE RAW_MEDADMIN_MED_NAME RAW_MEDADMIN_CODE RAW_MEDADMIN_DOSE_ADMIN RAW_MEDADMIN_DOSE_ADMIN_UNIT RAW_MEDADMIN_ROUTE".split(),
    "dispensing": "DISPENSINGID partner SOURCE PATID PRESCRIBINGID DISPENSE_DATE NDC DISPENSE_SOURCE DISPENSE_SUP DISPENSE_AMT DISPENSE_DOSE_DISP DISPENSE_DOSE_DISP_UNIT DISPENSE_ROUTE RAW_NDC RAW_DISPENSE_DOSE_DISP RAW_DISPENSE_DOSE_DISP_UNIT RAW_DISPENSE_ROUTE".split(),
    "immunization": "IMMUNIZATIONID partner SOURCE PATID ENCOUNTERID PROCEDURESID VX_PROVIDERID VX_RECORD_DATE VX_ADMIN_DATE VX_CODE_TYPE VX_CODE VX_STATUS VX_STATUS_REASON VX_SOURCE VX_DOSE VX_DOSE_UNIT VX_ROUTE VX_BODY_SITE VX_MANUFACTURER VX_LOT_NUM VX_EXP_DATE RAW_VX_NAME RAW_VX_CODE RAW_VX_CODE_TYPE RAW_VX_DOSE RAW_VX_DOSE_UNIT RAW_VX_ROUTE RAW_VX_BODY_SITE RAW_VX_STATUS RAW_VX_STATUS_REASON RAW_VX_MANUFACTURER".split(),
    "condition": "CONDITIONID partner SOURCE PATID ENCOUNTERID REPORT_DATE RESOLVE_DATE ONSET_DATE CONDITION_STATUS CONDITION CONDITION_TYPE CONDITION_SOURCE RAW_CONDITION_STATUS RAW_CONDITION RAW_CONDITION_TYPE RAW_CONDITION_SOURCE".split(),
    "obs_clin": "OBSCLINID partner SOURCE PATID ENCOUNTERID OBSCLIN_PROVIDERID OBSCLIN_START_DATE OBSCLIN_START_TIME OBSCLIN_STOP_DATE OBSCLIN_STOP_TIME OBSCLIN_TYPE OBSCLIN_CODE OBSCLIN_RESULT_QUAL OBSCLIN_RESULT_TEXT OBSCLIN_RESULT_SNOMED OBSCLIN_RESULT_NUM OBSCLIN_RESULT_MODIFIER OBSCLIN_RESULT_UNIT OBSCLIN_SOURCE OBSCLIN_ABN_IND RAW_OBSCLIN_NAME RAW_OBSCLIN_CODE RAW_OBSCLIN_TYPE RAW_OBSCLIN_RESULT RAW_OBSCLIN_MODIFIER RAW_OBSCLIN_UNIT".split(),
    "obs_gen": "OBSGENID partner SOURCE PATID ENCOUNTERID OBSGEN_PROVIDERID OBSGEN_START_DATE OBSGEN_START_TIME OBSGEN_STOP_DATE OBSGEN_STOP_TIME OBSGEN_TYPE OBSGEN_CODE OBSGEN_RESULT_QUAL OBSGEN_RESULT_TEXT OBSGEN_RESULT_NUM OBSGEN_RESULT_MODIFIER OBSGEN_RESULT_UNIT OBSGEN_TABLE_MODIFIED OBSGEN_ID_MODIFIED OBSGEN_SOURCE OBSGEN_ABN_IND RAW_OBSGEN_NAME RAW_OBSGEN_CODE RAW_OBSGEN_TYPE RAW_OBSGEN_RESULT RAW_OBSGEN_UNIT".split(),
    "death": "PATID partner SOURCE DEATH_DATE DEATH_DATE_IMPUTE DEATH_SOURCE DEATH_MATCH_CONFIDENCE".split(),
    "enrollment": "PATID partner SOURCE ENR_START_DATE ENR_END_DATE CHART ENR_BASIS".split(),
    "harvest": "NETWORKID partner NETWORK_NAME DATAMARTID DATAMART_NAME DATAMART_PLATFORM CDM_VERSION REFRESH_DEMOGRAPHIC_DATE REFRESH_ENCOUNTER_DATE".split(),
}

# Tables every delivery carries.
CORE_SOURCES = (
    "demographic", "provider", "encounter", "diagnosis", "procedure_records", "lab_result_cm",
    "vital", "prescribing", "lds_address_history", "death_cause",
)

# Shared vocabulary tables with their declared types.
VOCABULARY_SCHEMAS: dict[str, T.StructType] = {
    "concept": T.StructType([
        T.StructField("concept_id", T.LongType()),
        T.StructField("concept_name", T.StringType()),
        T.StructField("domain_id", T.StringType()),
        T.StructField("vocabulary_id", T.StringType()),
        T.StructField("concept_class_id", T.StringType()),
        T.StructField("standard_concept", T.StringType()),
        T.StructField("concept_code", T.StringType()),
        T.StructField("valid_start_date", T.DateType()),
        T.StructField("valid_end_date", T.DateType()),
        T.StructField("invalid_reason", T.StringType()),
    ]),
    "concept_relationship": T.StructType([
        T.StructField("concept_id_1", T.LongType()),
        T.StructField("concept_id_2", T.LongType()),
        T.StructField("relationship_id", T.StringType()),
        T.StructField("valid_start_date", T.DateType()),
        T.StructField("valid_end_date", T.DateType()),
        T.StructField("invalid_reason", T.StringType()),
    ]),
}

LINEAGE = "updated timestamp_ntz, source string, mapped_from string"

COMMON_EVENT = (
    "common_id bigint, person_id bigint, event_start_date date, event_start_datetime timestamp_ntz, "
    "event_start_time string, event_end_date date, event_end_datetime timestamp_ntz, "
    "event_end_time string, common_data_type_concept_id int, provider_id bigint, "
    "visit_occurrence_id bigint, visit_detail_id bigint, common_data_source_value string, "
    "stop_reason string, common_data_status_source_value string, common_data_status_concept_id int, "
    "value_as_number double, value_as_concept_id int, unit_concept_id int, unit_source_value string, "
    "operator_concept_id int, range_low string, range_high string, value_source_value string, "
    "qualifier_source_value string, qualifier_concept_id int, value_as_string string, quantity double, "
    "common_data_type_source_value string, operator_source_value string, pcornet_code_type string, "
    + LINEAGE
)

TARGETS: dict[str, str] = {
    "person": "person_id bigint, gender_concept_id int, year_of_birth int, month_of_birth int, day_of_birth int, birth_datetime timestamp_ntz, race_concept_id int, ethnicity_concept_id int, location_id bigint, provider_id bigint, care_site_id bigint, person_source_value string, gender_source_value string, gender_source_concept_id int, race_source_value string, race_source_concept_id int, ethnicity_source_value string, ethnicity_source_concept_id int, " + LINEAGE,
    "provider": "provider_id bigint, provider_name string, npi string, dea string, specialty_concept_id int, care_site_id bigint, year_of_birth int, gender_concept_id int, provider_source_value string, specialty_source_value string, specialty_source_concept_id int, gender_source_value string, gender_source_concept_id int, " + LINEAGE,
    "location": "location_id bigint, address_1 string, address_2 string, city string, state string, zip string, county string, location_source_value string, " + LINEAGE,
    "care_site": "care_site_id bigint, care_site_name string, place_of_service_concept_id int, location_id bigint, care_site_source_value string, place_of_service_source_value string, " + LINEAGE,
    "visit_occurrence": "visit_occurrence_id bigint, person_id bigint, visit_concept_id int, visit_start_date date, visit_start_datetime timestamp_ntz, visit_end_date date, visit_end_datetime timestamp_ntz, visit_type_concept_id int, provider_id bigint, care_site_id bigint, visit_source_value string, visit_source_concept_id int, admitting_source_concept_id int, admitting_source_value string, discharge_to_concept_id int, discharge_to_source_value string, preceding_visit_occurrence_id bigint, " + LINEAGE,
    "observation_period": "observation_period_id bigint, person_id bigint, observation_period_start_date date, observation_period_end_date date, period_type_concept_id int, " + LINEAGE,
    "specimen": "specimen_id bigint, person_id bigint, specimen_concept_id int, specimen_type_concept_id int, specimen_date date, specimen_datetime timestamp_ntz, quantity double, unit_concept_id int, anatomic_site_concept_id int, disease_status_concept_id int, specimen_source_id string, specimen_source_value string, unit_source_value string, anatomic_site_source_value string, disease_status_source_value string, " + LINEAGE,
    "death": "person_id bigint, death_date date, death_datetime timestamp_ntz, death_type_concept_id int, cause_concept_id int, cause_source_value string, cause_source_concept_id int, " + LINEAGE,
    "cdm_source": "cdm_source_name string, cdm_source_abbreviation string, cdm_holder string, source_description string, source_documentation_reference string, cdm_etl_reference string, source_release_date date, cdm_release_date date, cdm_version string, vocabulary_version string, cdm_version_concept_id int, updated timestamp_ntz, mapped_from string",
    "drug_exposure": "drug_exposure_id bigint, person_id bigint, drug_concept_id int, drug_exposure_start_date date, drug_exposure_start_datetime timestamp_ntz, drug_exposure_end_date date, drug_exposure_end_datetime timestamp_ntz, verbatim_end_date date, drug_type_concept_id int, stop_reason string, refills double, quantity double, days_supply double, sig string, route_concept_id int, lot_number string, provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, drug_source_value string, drug_source_concept_id int, route_source_value string, dose_unit_source_value string, " + LINEAGE,
    "condition_occurrence": "condition_occurrence_id bigint, person_id bigint, condition_concept_id int, condition_start_date date, condition_start_datetime timestamp_ntz, condition_end_date date, condition_end_datetime timestamp_ntz, condition_type_concept_id int, condition_status_concept_id int, stop_reason string, provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, condition_source_value string, condition_source_concept_id int, condition_status_source_value string, " + LINEAGE,
    "procedure_occurrence": "procedure_occurrence_id bigint, person_id bigint, procedure_concept_id int, procedure_date date, procedure_datetime timestamp_ntz, procedure_type_concept_id int, modifier_concept_id int, quantity double, provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, procedure_source_value string, procedure_source_concept_id int, modifier_source_value string, " + LINEAGE,
    "measurement": "measurement_id bigint, person_id bigint, measurement_concept_id int, measurement_date date, measurement_datetime timestamp_ntz, measurement_time string, measurement_type_concept_id int, operator_concept_id int, value_as_number double, value_as_concept_id int, unit_concept_id int, range_low string, range_high string, provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, measurement_source_value string, measurement_source_concept_id int, unit_source_value string, value_source_value string, " + LINEAGE,
    "observation": "observation_id bigint, person_id bigint, observation_concept_id int, observation_date date, observation_datetime timestamp_ntz, observation_type_concept_id int, value_as_number double, value_as_string string, value_as_concept_id int, qualifier_concept_id int, unit_concept_id int, provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, observation_source_value string, observation_source_concept_id int, unit_source_value string, qualifier_source_value string, value_source_concept_id int, value_source_value string, questionnaire_response_id bigint, " + LINEAGE,
    # Tables that complete the published model; the conversion derives no rows for them.
    "device_exposure": "device_exposure_id bigint, person_id bigint, device_concept_id int, device_exposure_start_date date, device_exposure_start_datetime timestamp_ntz, device_exposure_end_date date, device_exposure_end_datetime timestamp_ntz, device_type_concept_id int, unique_device_id string, quantity double, provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, device_source_value string, device_source_concept_id int, " + LINEAGE,
    "visit_detail": "visit_detail_id bigint, person_id bigint, visit_detail_concept_id int, visit_detail_start_date date, visit_detail_start_datetime timestamp_ntz, visit_detail_end_date date, visit_detail_end_datetime timestamp_ntz, visit_detail_type_concept_id int, provider_id bigint, care_site_id bigint, visit_detail_source_value string, visit_detail_source_concept_id int, admitting_source_value string, admitting_source_concept_id int, discharge_to_source_value string, discharge_to_concept_id int, preceding_visit_detail_id bigint, visit_detail_parent_id bigint, visit_occurrence_id bigint, " + LINEAGE,
    "note": "note_id bigint, person_id bigint, note_date date, note_datetime timestamp_ntz, note_type_concept_id int, note_class_concept_id int, note_title string, note_text string, encoding_concept_id int, language_concept_id int, provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, note_source_value string, " + LINEAGE,
    "fact_relationship": "domain_concept_id_1 int, fact_id_1 bigint, domain_concept_id_2 int, fact_id_2 bigint, relationship_concept_id int, " + LINEAGE,
    "condition_era": "condition_era_id bigint, person_id bigint, condition_concept_id int, condition_era_start_date date, condition_era_end_date date, condition_occurrence_count int",
    "cost": "cost_id bigint, cost_event_id bigint, cost_domain_id string, cost_type_concept_id int, currency_concept_id int, total_charge double, total_cost double, total_paid double, paid_by_payer double, paid_by_patient double, paid_patient_copay double, paid_patient_coinsurance double, paid_patient_deductible double, paid_by_primary double, paid_ingredient_cost double, paid_dispensing_fee double, payer_plan_period_id bigint, amount_allowed double, revenue_code_concept_id int, drg_concept_id int, revenue_code_source_value string, drg_source_value string",
    "drug_era": "drug_era_id bigint, person_id bigint, drug_concept_id int, drug_era_start_date date, drug_era_end_date date, drug_exposure_count int, gap_days int",
    "note_nlp": "note_nlp_id bigint, note_id bigint, section_concept_id int, snippet string, offset string, lexical_variant string, note_nlp_concept_id int, note_nlp_source_concept_id int, nlp_system string, nlp_date date, nlp_date_time timestamp_ntz, nlp_datetime timestamp_ntz, term_exists string, term_temporal string, term_modifiers string",
    "payer_plan_period": "payer_plan_period_id bigint, person_id bigint, payer_plan_period_start_date date, payer_plan_period_end_date date, payer_source_value string, plan_source_value string, family_source_value string, payer_concept_id int, payer_source_concept_id int, plan_concept_id int, plan_source_concept_id int, sponsor_concept_id int, sponsor_source_value string, sponsor_source_concept_id int, stop_reason_concept_id int, stop_reason_source_concept_id int",
    "dose_era": "dose_era_id bigint, person_id bigint, drug_concept_id int, unit_concept_id int, dose_value double, dose_era_start_date date, dose_era_end_date date",
}

EMPTY_TABLES = (
    "device_exposure", "visit_detail", "note", "fact_relationship", "condition_era", "cost",
    "drug_era", "note_nlp", "payer_plan_period", "dose_era",
)


def parse_columns(spec: str) -> list[tuple[str, str]]:
    out = []
    for part in spec.split(","):
        name, dtype = part.strip().rsplit(" ", 1)
        out.append((name, dtype))
    return out


_TYPES = {
    "string": T.StringType, "bigint": T.LongType, "int": T.IntegerType, "double": T.DoubleType,
    "date": T.DateType, "timestamp_ntz": T.TimestampNTZType, "timestamp": T.TimestampType,
}


def struct_of(spec: str, with_partner: bool = True) -> T.StructType:
    cols = parse_columns(spec)
    if with_partner:
        cols = [("partner", "string")] + cols
    return T.StructType([T.StructField(n, _TYPES[t]()) for n, t in cols])


def conform(df: DataFrame, spec: str, with_partner: bool = True) -> DataFrame:
    """Select the columns of ``spec`` in order, cast to their declared types.

    Columns the DataFrame lacks become typed NULLs; a value that does not fit its type
    becomes NULL rather than failing the job.
    """
    cols = parse_columns(spec)
    if with_partner:
        cols = [("partner", "string")] + cols
    present = set(df.columns)
    exprs: list[Column] = []
    for name, dtype in cols:
        if name in present:
            exprs.append(F.col(name).try_cast(dtype).alias(name) if dict(df.dtypes)[name] != dtype
                         else F.col(name))
        else:
            exprs.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*exprs)


def empty_table(spark, name: str) -> DataFrame:
    """An empty DataFrame with the full schema of target table ``name``."""
    return spark.createDataFrame([], struct_of(TARGETS[name]))
