"""Staging: every clinical fact becomes one row of the common event, whatever its source.

Each stager keeps facts whose patient and own id resolve (inner joins within the partner)
and attaches an optional visit and provider (left joins). The common event is then routed
to a target table by the domain of its code (see :mod:`harmonia.operators.routing`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions.codes import as_number, collapse_null_flavors, procedure_type
from harmonia.functions.dates import default_time, midnight_of, normalize_date, normalize_datetime
from harmonia.functions.valuesets import recode
from harmonia.operators.crosswalks import DEATH_CAUSE_KEY, vital_measures
from harmonia.operators.keys import OwnIds, resolve_optional, resolve_own, resolve_required
from harmonia.schemas import COMMON_EVENT, conform

EVENT_SOURCES = ("lab_result", "lab_procedure", "procedure", "diagnosis", "vital", "death_cause")


def _stamp(run_ts: _dt.datetime, mapped_from: str | Column) -> dict[str, Column]:
    return {
        "updated": F.lit(run_ts).cast("timestamp_ntz"),
        "source": F.col("SOURCE"),
        "mapped_from": mapped_from if isinstance(mapped_from, Column) else F.lit(mapped_from),
    }


def _finish(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    keep = ["partner", "common_id", "person_id", "visit_occurrence_id"]
    if "provider_id" in df.columns:
        keep.append("provider_id")
    selected = df.select(*keep, *[v.alias(k) for k, v in values.items()])
    return conform(selected, COMMON_EVENT)


def _resolve(facts: DataFrame, person: DataFrame, own: OwnIds, own_key: str | None, own_id: str,
             visit: DataFrame | None, provider: DataFrame | None = None,
             provider_key: str = "PROVIDERID", own_on: list[str] | None = None) -> DataFrame:
    """Own id first (a minting step must rank every fact), then patient, visit and provider.

    ``own_on`` names a composite key matched NULL-safe in every part, in place of ``own_key``.
    """
    if own_on is None:
        df = resolve_own(facts, own, [own_key], own_id, "common_id")
    else:
        df = resolve_own(facts, own, own_on, own_id, "common_id", null_safe=True)
    df = resolve_required(df, person, "PATID", "PATID", "person_id", "person_id")
    if visit is not None:
        df = resolve_optional(df, visit, "ENCOUNTERID", "ENCOUNTERID", "visit_occurrence_id",
                              "visit_occurrence_id")
    else:
        df = df.withColumn("visit_occurrence_id", F.lit(None).cast("long"))
    if provider is not None:
        df = resolve_optional(df, provider, provider_key, "PROVIDERID", "provider_id", "provider_id")
    return df


def _span(start: str, end: str, start_time: str | None = None, end_time: str | None = None) -> dict[str, Column]:
    """Start and end date, datetime and time columns of an event."""
    out = {
        "event_start_date": normalize_date(start),
        "event_start_datetime": normalize_datetime(start, start_time) if start_time else midnight_of(start),
        "event_end_date": normalize_date(end),
        "event_end_datetime": normalize_datetime(end, end_time) if end_time else midnight_of(end),
    }
    if start_time:
        out["event_start_time"] = default_time(start_time)
    if end_time:
        out["event_end_time"] = default_time(end_time)
    return out


def _lab_values() -> dict[str, Column]:
    """What a lab result's event and that of its ordered procedure have in common."""
    return {
        "common_data_type_concept_id": recode("LAB_RESULT_SOURCE", "lab_result_source_to_type"),
        "common_data_type_source_value": F.col("LAB_RESULT_SOURCE"),
        "operator_concept_id": recode("RESULT_MODIFIER", "operator"),
    }


def _result_values(date: str = "RESULT_DATE", time: str = "RESULT_TIME") -> dict[str, Column]:
    return {
        **_span(date, date, time, time),
        "common_data_source_value": F.col("LAB_LOINC"),
        "pcornet_code_type": F.lit("LC"),
        "value_as_number": as_number("RESULT_NUM"),
        "value_as_concept_id": recode("RESULT_QUAL", "result_qual_to_value_as"),
        "unit_concept_id": recode("RESULT_UNIT", "result_unit_to_unit"),
        "unit_source_value": F.col("RESULT_UNIT"),
        "operator_source_value": F.col("RESULT_MODIFIER"),
        "range_low": F.col("NORM_RANGE_LOW"),
        "range_high": F.col("NORM_RANGE_HIGH"),
        "value_source_value": F.concat(F.col("RESULT_NUM"), F.lit(" - "), F.col("RESULT_QUAL")),
    }


def _order_values() -> dict[str, Column]:
    return {
        **_span("LAB_ORDER_DATE", "LAB_ORDER_DATE"),
        "common_data_source_value": F.col("LAB_PX"),
        "pcornet_code_type": F.coalesce(collapse_null_flavors("LAB_PX_TYPE"), F.lit("NI")),
        "qualifier_concept_id": F.lit(44814650),
        "qualifier_source_value": F.lit("No Information"),
    }


def events_lab_result(lab: DataFrame, person: DataFrame, ids_lab: OwnIds, visit: DataFrame,
                      run_ts: _dt.datetime) -> DataFrame:
    df = _resolve(lab, person, ids_lab, "LAB_RESULT_CM_ID", "omop_id", visit)
    return _finish(df, {**_lab_values(), **_result_values(), **_stamp(run_ts, "LAB_RESULT_CM")})


def events_lab_procedure(lab: DataFrame, person: DataFrame, ids_lab_px: OwnIds, visit: DataFrame,
                         run_ts: _dt.datetime) -> DataFrame:
    with_px = lab.where(F.col("LAB_PX").isNotNull())
    df = _resolve(with_px, person, ids_lab_px, "LAB_RESULT_CM_ID", "omop_id", visit)
    return _finish(df, {**_lab_values(), **_order_values(), **_stamp(run_ts, "LAB_RESULT_CM_PX")})


def events_lab(lab: DataFrame, person: DataFrame, ids_lab: DataFrame, ids_lab_px: DataFrame, visit: DataFrame,
               run_ts: _dt.datetime) -> DataFrame:
    """Both events of every lab result, in one pass: patient and visit are found once for a row,
    which then becomes one event, or two if it names an ordered procedure."""
    known = resolve_required(lab, person, "PATID", "PATID", "person_id", "person_id")
    known = resolve_optional(known, visit, "ENCOUNTERID", "ENCOUNTERID", "visit_occurrence_id", "visit_occurrence_id",
                             spread_by=["LAB_RESULT_CM_ID"])
    kinds = F.when(F.col("LAB_PX").isNotNull(), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    ids = [x.select("partner", "LAB_RESULT_CM_ID", "omop_id", F.lit(is_order).alias("is_order"))
           for x, is_order in ((ids_lab, False), (ids_lab_px, True))]
    df = resolve_own(known.withColumn("is_order", F.explode(kinds)), ids[0].union(ids[1]), ["LAB_RESULT_CM_ID", "is_order"], "omop_id", "common_id")
    is_order = F.col("is_order")
    df = df.withColumns({"_date": F.when(is_order, F.col("LAB_ORDER_DATE")).otherwise(F.col("RESULT_DATE")),
                         "_time": F.when(~is_order, F.col("RESULT_TIME"))})
    result, order, dated = _result_values("_date", "_time"), _order_values(), _span("_date", "_date")
    own = {name: F.when(is_order, order.get(name, F.lit(None))).otherwise(result.get(name, F.lit(None)))
           for name in {**result, **order} if name not in dated} | {name: result[name] for name in dated}
    source = F.when(is_order, "LAB_RESULT_CM_PX").otherwise("LAB_RESULT_CM")
    return _finish(df, {**_lab_values(), **own, **_stamp(run_ts, source)})


def events_procedure(procedures: DataFrame, person: DataFrame, ids_px: OwnIds, visit: DataFrame,
                     provider: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    df = _resolve(procedures, person, ids_px, "PROCEDURESID", "omop_id", visit, provider)
    values = {
        **_span("PX_DATE", "PX_DATE"),
        "common_data_type_concept_id": procedure_type("PX_SOURCE", "PPX"),
        "common_data_type_source_value": F.col("PX_SOURCE"),
        "common_data_source_value": F.col("PX"),
        "pcornet_code_type": collapse_null_flavors("PX_TYPE"),
        **_stamp(run_ts, "PROCEDURES"),
    }
    return _finish(df, values)


def events_diagnosis(diagnosis: DataFrame, person: DataFrame, ids_dx: OwnIds, visit: DataFrame,
                     provider: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    df = _resolve(diagnosis, person, ids_dx, "DIAGNOSISID", "omop_id", visit, provider)
    values = {
        **_span("ADMIT_DATE", "DX_DATE"),
        "common_data_type_concept_id": recode("DX_ORIGIN", "diagnosis_type"),
        "common_data_type_source_value": F.col("DX_ORIGIN"),
        "common_data_status_concept_id": recode("DX_SOURCE", "diagnosis_status"),
        "common_data_status_source_value": F.col("DX_SOURCE"),
        "common_data_source_value": F.col("DX"),
        "pcornet_code_type": collapse_null_flavors("DX_TYPE"),
        **_stamp(run_ts, "DIAGNOSIS"),
    }
    return _finish(df, values)


def events_condition(condition: DataFrame, person: DataFrame, ids_cond: OwnIds, visit: DataFrame,
                     run_ts: _dt.datetime) -> DataFrame:
    df = _resolve(condition, person, ids_cond, "CONDITIONID", "omop_id", visit)
    values = {
        **_span("REPORT_DATE", "RESOLVE_DATE"),
        "common_data_type_concept_id": recode("CONDITION_SOURCE", "condition_type"),
        "common_data_type_source_value": F.col("CONDITION_SOURCE"),
        "common_data_status_concept_id": recode("CONDITION_STATUS", "condition_status"),
        "common_data_status_source_value": F.col("CONDITION_STATUS"),
        "common_data_source_value": F.col("CONDITION"),
        "pcornet_code_type": collapse_null_flavors("CONDITION_TYPE"),
        **_stamp(run_ts, "CONDITION"),
    }
    return _finish(df, values)


def _events_observation(obs: DataFrame, prefix: str, sets: str, key: str, person: DataFrame,
                        ids_obs: OwnIds, visit: DataFrame, provider: DataFrame,
                        run_ts: _dt.datetime, mapped_from: str) -> DataFrame:
    df = _resolve(obs, person, ids_obs, key, "omop_id", visit, provider, provider_key=f"{prefix}PROVIDERID")
    values = {
        **_span(f"{prefix}START_DATE", f"{prefix}STOP_DATE", f"{prefix}START_TIME", f"{prefix}STOP_TIME"),
        "common_data_type_concept_id": recode(f"{prefix}SOURCE", f"{sets}_type"),
        "common_data_type_source_value": F.col(f"{prefix}SOURCE"),
        "common_data_source_value": F.col(f"{prefix}CODE"),
        "pcornet_code_type": collapse_null_flavors(f"{prefix}TYPE"),
        "value_as_number": as_number(f"{prefix}RESULT_NUM"),
        "value_as_string": F.col(f"{prefix}RESULT_TEXT"),
        "value_as_concept_id": recode(f"{prefix}RESULT_QUAL", f"{sets}_result_qual_value_as"),
        "unit_concept_id": recode(f"{prefix}RESULT_UNIT", "result_unit_to_unit"),
        "unit_source_value": F.col(f"{prefix}RESULT_UNIT"),
        "qualifier_concept_id": recode(f"{prefix}RESULT_MODIFIER", f"{sets}_result_modifier_qualifier"),
        "qualifier_source_value": F.col(f"{prefix}RESULT_MODIFIER"),
        **_stamp(run_ts, mapped_from),
    }
    return _finish(df, values)


def events_obs_clin(obs_clin: DataFrame, person: DataFrame, ids_obs: OwnIds, visit: DataFrame,
                    provider: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    return _events_observation(obs_clin, "OBSCLIN_", "obs_clin", "OBSCLINID", person, ids_obs, visit,
                               provider, run_ts, "OBS_CLIN")


def events_obs_gen(obs_gen: DataFrame, person: DataFrame, ids_obs: OwnIds, visit: DataFrame,
                   provider: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    return _events_observation(obs_gen, "OBSGEN_", "obs_gen", "OBSGENID", person, ids_obs, visit,
                               provider, run_ts, "OBS_GEN")


# Fixed codes and units of the vital measures.
VITAL_CODES: dict[str, tuple[str, str]] = {
    "WT": ("29463-7", "LC"),
    "HT": ("8302-2", "LC"),
    "BMI": ("39156-5", "LC"),
    "SMOKING": ("63638-1", "LC"),
    "TOBACCO": ("229819007", "SM"),
    "TOBACCO_TYPE": ("229819007", "SM"),
}
VITAL_UNITS: dict[str, tuple[int, str]] = {
    "WT": (8739, "[lb_us]"),
    "HT": (9330, "inches"),
    "BMI": (9531, "kg/m2"),
    "DIASTOLIC": (8876, "mmHg"),
    "SYSTOLIC": (8876, "mmHg"),
}
VITAL_VALUE_SETS: dict[str, tuple[str, str]] = {
    "SMOKING": ("smoking_to_smoking", "smoking_to_smoking_text"),
    "TOBACCO": ("tobacco_to_tobacco", "tobacco_to_tobacco_text"),
    "TOBACCO_TYPE": ("tobacco_type_to_tobacco_type", "tobacco_type_to_tobacco_type_text"),
}
NUMERIC_VITALS = ("WT", "HT", "BMI", "DIASTOLIC", "SYSTOLIC")


def _by_measure(table: dict[str, Column], default: Column | None = None) -> Column:
    dt = F.col("data_type")
    expr = None
    for name, value in table.items():
        expr = F.when(dt == name, value) if expr is None else expr.when(dt == name, value)
    if default is not None:
        expr = expr.otherwise(default)
    return expr


def events_vital(vital: DataFrame, person: DataFrame, ids_vital: OwnIds, visit: DataFrame,
                 run_ts: _dt.datetime) -> DataFrame:
    """Unpivot each reading into one event per populated measure (one scan of VITAL).

    With a crosswalk, patient and visit are found once per reading, before it becomes up to
    eight rows; ids minted in place need every measure first.
    """
    keep = ("partner", "SOURCE", "PATID", "VITALID", "ENCOUNTERID", "MEASURE_DATE", "MEASURE_TIME",
            "VITAL_SOURCE", "BP_POSITION")
    own_on = ["VITALID", "data_type"]
    if isinstance(ids_vital, DataFrame):
        known = resolve_required(vital, person, "PATID", "PATID", "person_id", "person_id")
        known = resolve_optional(known, visit, "ENCOUNTERID", "ENCOUNTERID", "visit_occurrence_id",
                                 "visit_occurrence_id", spread_by=["VITALID"])
        measures = vital_measures(known, (*keep, "person_id", "visit_occurrence_id"))
        df = resolve_own(measures, ids_vital, own_on, "omop_id", "common_id", null_safe=True)
    else:
        df = _resolve(vital_measures(vital, keep), person, ids_vital, "VITALID", "omop_id", visit, own_on=own_on)
    raw = F.col("raw_value")
    code = _by_measure({
        **{k: F.lit(v[0]) for k, v in VITAL_CODES.items()},
        "DIASTOLIC": recode("BP_POSITION", "bp_position_diastolic_to_pb_code"),
        "SYSTOLIC": recode("BP_POSITION", "bp_position_systolic_to_pb_code"),
    })
    code_type = _by_measure({
        **{k: F.lit(v[1]) for k, v in VITAL_CODES.items()},
        "DIASTOLIC": recode("BP_POSITION", "bp_position_to_pb_code_type"),
        "SYSTOLIC": recode("BP_POSITION", "bp_position_to_pb_code_type"),
    })
    numeric = F.col("data_type").isin(*NUMERIC_VITALS)
    values = {
        **_span("MEASURE_DATE", "MEASURE_DATE", "MEASURE_TIME", "MEASURE_TIME"),
        "common_data_type_concept_id": recode("VITAL_SOURCE", "vital_source_to_type"),
        "common_data_type_source_value": F.col("VITAL_SOURCE"),
        "common_data_source_value": code,
        "pcornet_code_type": code_type,
        "value_as_number": F.when(numeric, as_number(raw)),
        "operator_concept_id": F.when(numeric, F.lit(4172703)),
        "operator_source_value": F.when(numeric, F.lit("=")),
        "value_as_concept_id": _by_measure({k: recode(raw, v[0]) for k, v in VITAL_VALUE_SETS.items()}),
        "value_as_string": _by_measure({k: recode(raw, v[1]) for k, v in VITAL_VALUE_SETS.items()}),
        "unit_concept_id": _by_measure({k: F.lit(v[0]) for k, v in VITAL_UNITS.items()}),
        "unit_source_value": _by_measure({k: F.lit(v[1]) for k, v in VITAL_UNITS.items()}),
        "value_source_value": raw,
        **_stamp(run_ts, F.concat(F.lit("VITAL_"), F.col("data_type"))),
    }
    return _finish(df, values)


def events_death_cause(death_cause: DataFrame, person: DataFrame, ids_death_cause: OwnIds,
                       run_ts: _dt.datetime, death: DataFrame | None = None) -> DataFrame:
    """Causes of death, dated by the patient's death date when DEATH rows are given."""
    df = _resolve(death_cause, person, ids_death_cause, None, "omop_id", None,
                  own_on=list(DEATH_CAUSE_KEY))
    if death is not None:
        d = death.select("partner", "PATID", F.col("DEATH_DATE").alias("_death_date"))
        df = df.join(d, ["partner", "PATID"], "left")
        start = "_death_date"
    else:
        df = df.withColumn("_death_date", F.lit(None).cast("string"))
        start = "_death_date"
    values = {
        **_span(start, start),
        "common_data_type_concept_id": recode("DEATH_CAUSE_TYPE", "death_cause_type"),
        "common_data_type_source_value": F.col("DEATH_CAUSE_TYPE"),
        "common_data_status_concept_id": F.lit(4230359),
        "common_data_status_source_value": F.lit("Final diagnosis (discharge)"),
        "common_data_source_value": F.col("DEATH_CAUSE"),
        "pcornet_code_type": collapse_null_flavors("DEATH_CAUSE_CODE"),
        **_stamp(run_ts, "DEATH_CAUSE"),
    }
    return _finish(df, values)
