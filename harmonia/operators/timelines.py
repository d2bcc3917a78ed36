"""Facts set against a patient's dated periods: life span, enrollment, addresses and hospital stays."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions.dates import EVENT_SENTINEL, parse_date
from harmonia.operators.eras import eras
from harmonia.operators.keys import resolve_optional, resolve_required

#: The date that places each fact table's records in time.
RECORD_DATES = {
    "encounter": "ADMIT_DATE", "diagnosis": "ADMIT_DATE", "procedure_records": "PX_DATE", "lab_result_cm": "RESULT_DATE",
    "vital": "MEASURE_DATE", "prescribing": "RX_START_DATE", "condition": "REPORT_DATE", "med_admin": "MEDADMIN_START_DATE",
    "dispensing": "DISPENSE_DATE", "immunization": "VX_ADMIN_DATE", "obs_clin": "OBSCLIN_START_DATE", "obs_gen": "OBSGEN_START_DATE",
}
#: Encounter types of hospital stays.
INPATIENT = ("IP", "EI")
READMISSION_DAYS = 30
#: An open end.
FOREVER = _dt.date(9999, 12, 31)


def record_timing_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(partner, fact_table, dated_rows, before_birth, after_death, outside_enrollment).

    Counts records dated before the patient's earliest birth date, after the latest death date, or
    within no enrollment period. Records with an unreadable date are in none of the counts; a patient
    without a readable birth or death date adds nothing to that count. An enrollment whose end is
    missing or unreadable is open; records without a patient or enrollment are outside.

    Records are first counted by patient and day. Then each patient's days and enrollments are put in
    order once: a day is enrolled if the latest end among the periods that have started is not before
    it. So no record meets more than one row of another table. Life spans are found in the same order,
    so that a task sorts and holds its rows only once.
    """
    parts = [tables[name].groupBy("partner", "PATID", parse_date(column).alias("day")).agg(F.count(F.lit(1)).alias("records"))
             .withColumn("fact_table", F.lit(name)) for name, column in RECORD_DATES.items() if name in tables]
    parts.append(tables["demographic"].select("partner", "PATID", parse_date("BIRTH_DATE").alias("birth")))
    parts.append(tables["death"].select("partner", "PATID", parse_date("DEATH_DATE").alias("death")))
    parts.append(tables["enrollment"].select("partner", "PATID", parse_date("ENR_START_DATE").alias("day"),
                                             F.coalesce(parse_date("ENR_END_DATE"), F.lit(FOREVER)).alias("enrolled_to")).where("day is not null"))
    ordered = Window.partitionBy("partner", "PATID").orderBy("day", F.col("fact_table").isNotNull())
    patient = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    started = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(
        "partner", "fact_table", "day", "records", F.min("birth").over(patient).alias("born"), F.max("death").over(patient).alias("died"),
        F.max("enrolled_to").over(started).alias("enrolled_to"))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("records"))), F.lit(0))
    day = F.col("day")
    return rows.where("fact_table is not null").groupBy("partner", "fact_table").agg(
        count(day.isNotNull()).alias("dated_rows"), count(day < F.col("born")).alias("before_birth"), count(day > F.col("died")).alias("after_death"),
        count(day.isNotNull() & F.coalesce(F.col("enrolled_to") < day, F.lit(True))).alias("outside_enrollment"))


def visit_home_location(visits: DataFrame, addresses: DataFrame, ids_person: DataFrame, ids_location: DataFrame) -> DataFrame:
    """Each visit with the address in force on its first day.

    Of several addresses the one that started last counts, then the one with the greatest location id.
    An address needs a zip code and a readable start; without a readable end it is still in force. A
    visit on an unknown date, or without an address in force, has none. Visits and addresses are made
    distinct by patient and date before they meet, so a patient with many visits is compared by day.
    """
    start, end = parse_date("ADDRESS_PERIOD_START"), F.coalesce(parse_date("ADDRESS_PERIOD_END"), F.lit(FOREVER))
    known = (addresses.select("partner", "PATID", F.col("ADDRESS_ZIP5").alias("zip"), start.alias("address_start_date"), end.alias("address_end"))
             .where("zip is not null and address_start_date is not null").distinct())
    known = resolve_required(known, ids_person, "PATID", "PATID", "person_id", "person_id")
    known = resolve_optional(known, ids_location.where("zip is not null"), "zip", "zip", "location_id", "location_id")
    keys = ["partner", "person_id", "visit_start_date"]
    days = visits.where(F.col("visit_start_date") != F.lit(EVENT_SENTINEL)).select(*keys).distinct()
    home = (days.join(known, keys[:2]).where("visit_start_date between address_start_date and address_end")
            .groupBy(*keys).agg(F.max(F.struct("address_start_date", "location_id", "zip")).alias("home")))
    return visits.select("partner", "visit_occurrence_id", "person_id", "visit_start_date").join(home, keys, "left").select(
        "partner", "visit_occurrence_id", "person_id", "visit_start_date", "home.location_id", "home.zip", "home.address_start_date")


def infer_visits(events: DataFrame, visits: DataFrame) -> DataFrame:
    """Common events, where those that name no visit get the one during which they happened.

    Of several visits of the patient on that day the one that started last counts, then the one that
    ended first, then the least id. A visit that ends before it starts, or on an unknown date, lasts for
    its first day; one whose start is unknown is not used. Events on an unknown date, or on a day without a visit, stay without one. Patients'
    days and visits are made distinct before they meet. Both tables are read twice or more: pass stored ones.
    """
    keys = ["partner", "person_id", "event_start_date"]
    days = events.where(F.col("visit_occurrence_id").isNull() & (F.col("event_start_date") != F.lit(EVENT_SENTINEL))).select(*keys).distinct()
    spans = (visits.where(F.col("visit_start_date") != F.lit(EVENT_SENTINEL))
             .groupBy("partner", "person_id", "visit_start_date", F.greatest("visit_start_date", "visit_end_date").alias("until"))
             .agg(F.min("visit_occurrence_id").alias("id")))
    nearest = F.min(F.struct(F.datediff("event_start_date", "visit_start_date").alias("after"), "until", "id"))
    found = (days.join(spans, keys[:2]).where("event_start_date between visit_start_date and until")
             .groupBy(*keys).agg(nearest["id"].alias("__visit")))
    return events.join(found, keys, "left").withColumn("visit_occurrence_id", F.coalesce("visit_occurrence_id", "__visit")).select(*events.columns)


def inpatient_stays(encounter: DataFrame, ids_person: DataFrame) -> DataFrame:
    """Hospital encounters that share a day joined into stays, marked if a readmission follows within 30 days.

    An encounter without a readable admission date is left out. One without a discharge date, or with
    one before its admission, covers its first day. ``readmitted`` is NULL where no discharge is known.
    """
    admitted, left = parse_date("ADMIT_DATE"), parse_date("DISCHARGE_DATE")
    rows = encounter.where(F.upper("ENC_TYPE").isin(*INPATIENT)).select(
        "partner", "PATID", "ENCOUNTERID", admitted.alias("start"), F.when(left >= admitted, left).alias("discharge_date")).where("start is not null")
    rows = resolve_required(rows, ids_person, "PATID", "PATID", "person_id", "person_id").withColumn("end", F.coalesce("discharge_date", "start"))
    stays = eras(rows, ["partner", "person_id"], "ENCOUNTERID", max_gap=0, latest=["discharge_date"])
    following = F.lead("era_start").over(Window.partitionBy("partner", "person_id").orderBy("era_start"))
    again = F.coalesce(F.datediff("next_admit_date", "discharge_date") <= READMISSION_DAYS, F.lit(False))
    return stays.withColumn("next_admit_date", following).select(
        "partner", "person_id", F.col("era_start").alias("admit_date"), "discharge_date", F.col("records").alias("encounters"), "next_admit_date",
        F.when(F.col("discharge_date").isNotNull(), again).alias("readmitted"))
