"""Reference SQL (DuckDB) for the job summaries: stored crosswalk sizes and converted row counts."""

from __future__ import annotations

from harmonia.operators import crosswalks_sql as X
from harmonia.operators import entities_sql as E
from harmonia.operators import routing_sql as R
from harmonia.operators import supplementary_sql as S

_CROSSWALKS = {
    "ids_person": X.IDS_PERSON_SQL, "ids_provider": X.IDS_PROVIDER_SQL, "ids_care_site": X.IDS_CARE_SITE_SQL,
    "ids_visit": X.IDS_VISIT_SQL, "ids_location": X.IDS_LOCATION_SQL, "ids_address": X.IDS_ADDRESS_SQL,
    "ids_diagnosis": X.IDS_DIAGNOSIS_SQL, "ids_procedures": X.IDS_PROCEDURES_SQL,
    "ids_lab_result": X.IDS_LAB_RESULT_SQL, "ids_lab_procedure": X.IDS_LAB_PROCEDURE_SQL,
    "ids_specimen": X.IDS_SPECIMEN_SQL, "ids_vital": X.IDS_VITAL_SQL, "ids_prescribing": X.IDS_PRESCRIBING_SQL,
    "ids_death_cause": X.IDS_DEATH_CAUSE_SQL,
}

_TARGETS = {
    "person": E.PERSON_SQL, "provider": E.OMOP_PROVIDER_SQL, "location": E.LOCATION_SQL,
    "care_site": E.CARE_SITE_SQL, "visit_occurrence": E.VISIT_OCCURRENCE_SQL, "specimen": E.SPECIMEN_SQL,
    "drug_exposure": E.DRUG_EXPOSURE_FROM_PRESCRIBING_SQL, "condition_occurrence": R.CONDITION_OCCURRENCE_SQL,
    "procedure_occurrence": R.PROCEDURE_OCCURRENCE_SQL, "measurement": R.MEASUREMENT_SQL,
    "observation": R.OBSERVATION_SQL,
    "demographic_supplementary": S.DEMOGRAPHIC_SUPPLEMENTARY_SQL,
    "encounter_supplementary": S.ENCOUNTER_SUPPLEMENTARY_SQL,
    "diagnosis_supplementary": S.DIAGNOSIS_SUPPLEMENTARY_SQL,
    "procedures_supplementary": S.PROCEDURES_SUPPLEMENTARY_SQL,
    "lab_result_cm_supplementary": S.LAB_RESULT_CM_SUPPLEMENTARY_SQL,
    "prescribing_supplementary": S.PRESCRIBING_SUPPLEMENTARY_SQL,
    "death_cause_supplementary": S.DEATH_CAUSE_SUPPLEMENTARY_SQL,
    "provider_supplementary": S.PROVIDER_SUPPLEMENTARY_SQL,
    "vital_supplementary": S.VITAL_SUPPLEMENTARY_SQL,
    "lds_address_history_supplementary": S.LDS_ADDRESS_HISTORY_SUPPLEMENTARY_SQL,
}

BUILD_CROSSWALKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS crosswalk, partner, count(*) AS n_ids FROM ({sql}) GROUP BY partner"
    for name, sql in _CROSSWALKS.items())

CONVERT_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS target_table, partner, count(*) AS rows FROM ({sql}) GROUP BY partner"
    for name, sql in _TARGETS.items())
