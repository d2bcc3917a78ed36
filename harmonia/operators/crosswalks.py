"""Id crosswalks: from each source's natural key to a repeatable surrogate id, per partner.

Offsets (the second-to-last two digits of layout-B ids) keep ids of different sources
apart when they land in one table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions.codes import composite_key, is_informative, is_measured
from harmonia.functions.dates import parse_date
from harmonia.functions.ids import N_BUCKETS, bucket_of, id_from_seq, mint_ids, with_ids_in_place

# Source offsets for layout-B ids.
OFFSETS: dict[str, int] = {
    "lab_result": 1, "condition": 2, "diagnosis": 3, "med_admin": 4, "prescribing": 5,
    "dispensing": 6, "obs_clin": 7, "obs_gen": 8, "address": 9, "immunization": 10,
    "pro_cm": 11, "procedures": 12, "death_cause": 13, "lab_procedure": 14, "specimen": 15,
    "enrollment": 16, "address_location": 28, "location": 29,
}

# Vital measures: (name, source column, offset, numeric?).
VITAL_MEASURES: tuple[tuple[str, str, int, bool], ...] = (
    ("WT", "WT", 20, True),
    ("HT", "HT", 21, True),
    ("BMI", "ORIGINAL_BMI", 22, True),
    ("DIASTOLIC", "DIASTOLIC", 23, True),
    ("SYSTOLIC", "SYSTOLIC", 24, True),
    ("SMOKING", "SMOKING", 25, False),
    ("TOBACCO", "TOBACCO", 26, False),
    ("TOBACCO_TYPE", "TOBACCO_TYPE", 27, False),
)

DEATH_CAUSE_KEY = ("PATID", "DEATH_CAUSE", "DEATH_CAUSE_CODE", "DEATH_CAUSE_TYPE", "DEATH_CAUSE_SOURCE")
ENROLLMENT_KEY = ("PATID", "ENR_START_DATE", "ENR_BASIS")


def key_crosswalk(source: DataFrame, key: str, id_col: str, partners: Mapping[str, int],
                  offset: int | None = None) -> DataFrame:
    """One id per distinct (partner, key) of ``source``; layout A without offset, else B."""
    keys = source.select("partner", key)
    return mint_ids(keys, [key], id_col, partners, offset).select("partner", key, id_col)


def ids_person(demographic: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(demographic, "PATID", "person_id", partners)


def ids_provider(provider: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(provider, "PROVIDERID", "provider_id", partners)


def ids_visit(encounter: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(encounter, "ENCOUNTERID", "visit_occurrence_id", partners)


def ids_care_site(encounter: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    facilities = encounter.where(F.col("FACILITYID").isNotNull())
    return key_crosswalk(facilities, "FACILITYID", "care_site_id", partners)


def ids_location(encounter: DataFrame, lds_address_history: DataFrame,
                 partners: Mapping[str, int]) -> DataFrame:
    """One id per (partner, zip) seen as a facility location or an address zip; NULL is a zip."""
    zips = encounter.select("partner", F.col("FACILITY_LOCATION").alias("zip"), "SOURCE").unionByName(
        lds_address_history.select("partner", F.col("ADDRESS_ZIP5").alias("zip"), "SOURCE"))
    out = mint_ids(zips, ["zip"], "location_id", partners, OFFSETS["location"],
                   extra_aggs=[F.min("SOURCE").alias("source")])
    return out.select("partner", "zip", "location_id", "source")


def ids_address(lds_address_history: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(lds_address_history, "ADDRESSID", "address_id", partners, OFFSETS["address"])


def ids_diagnosis(diagnosis: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(diagnosis, "DIAGNOSISID", "omop_id", partners, OFFSETS["diagnosis"])


def ids_procedures(procedures: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(procedures, "PROCEDURESID", "omop_id", partners, OFFSETS["procedures"])


def ids_lab_result(lab: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(lab, "LAB_RESULT_CM_ID", "omop_id", partners, OFFSETS["lab_result"])


def ids_lab_procedure(lab: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    with_px = lab.where(F.col("LAB_PX").isNotNull())
    return key_crosswalk(with_px, "LAB_RESULT_CM_ID", "omop_id", partners, OFFSETS["lab_procedure"])


def ids_specimen(lab: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    named = lab.where(is_informative("SPECIMEN_SOURCE"))
    return key_crosswalk(named, "LAB_RESULT_CM_ID", "specimen_id", partners, OFFSETS["specimen"])


def ids_prescribing(prescribing: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(prescribing, "PRESCRIBINGID", "omop_id", partners, OFFSETS["prescribing"])


def ids_med_admin(med_admin: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(med_admin, "MEDADMINID", "omop_id", partners, OFFSETS["med_admin"])


def ids_dispensing(dispensing: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(dispensing, "DISPENSINGID", "omop_id", partners, OFFSETS["dispensing"])


def ids_immunization(immunization: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(immunization, "IMMUNIZATIONID", "omop_id", partners, OFFSETS["immunization"])


def ids_condition(condition: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(condition, "CONDITIONID", "omop_id", partners, OFFSETS["condition"])


def ids_obs_clin(obs_clin: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(obs_clin, "OBSCLINID", "omop_id", partners, OFFSETS["obs_clin"])


def ids_obs_gen(obs_gen: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(obs_gen, "OBSGENID", "omop_id", partners, OFFSETS["obs_gen"])


def vital_measures(vital: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot each vital row into one row per populated measure, in one pass over the table.

    Output: ``keep`` columns plus ``data_type``, ``raw_value`` and ``measure_offset``. Numeric
    measures are populated when the text is a non-zero number, coded ones when the code is
    not NULL or a null flavour.
    """
    structs = []
    for name, column, offset, numeric in VITAL_MEASURES:
        populated = is_measured(column) if numeric else is_informative(column)
        structs.append(F.struct(
            F.lit(name).alias("data_type"),
            F.col(column).alias("raw_value"),
            F.lit(offset).alias("measure_offset"),
            populated.alias("populated"),
        ))
    exploded = vital.select(*keep, F.inline(F.array(*structs)))
    return exploded.where("populated").drop("populated")


def ids_vital(vital: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    measures = vital_measures(vital, ("partner", "VITALID"))
    out = mint_ids(measures, ["VITALID"], "omop_id", partners, offset=F.col("measure_offset"),
                   group_cols=["data_type", "measure_offset"])
    return out.select("partner", "VITALID", "data_type", "omop_id")


def ids_death_cause(death_cause: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    """One id per distinct five-part cause of death, NULL-safe in every part."""
    keys = death_cause.select("partner", *DEATH_CAUSE_KEY)
    out = mint_ids(keys, list(DEATH_CAUSE_KEY), "omop_id", partners, OFFSETS["death_cause"],
                   hash_col=composite_key(*DEATH_CAUSE_KEY))
    return out.select("partner", *DEATH_CAUSE_KEY, "omop_id")


def ids_enrollment(enrollment: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    keys = enrollment.select("partner", *ENROLLMENT_KEY)
    out = mint_ids(keys, list(ENROLLMENT_KEY), "omop_id", partners, OFFSETS["enrollment"],
                   hash_col=composite_key(*ENROLLMENT_KEY))
    return out.select("partner", *ENROLLMENT_KEY, "omop_id")


def ids_pro_cm(pro_cm: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    return key_crosswalk(pro_cm, "PRO_CM_ID", "omop_id", partners, OFFSETS["pro_cm"])


# Fact crosswalks whose source table is also the fact table: key column and source offset.
FACT_KEYS: dict[str, tuple[str, str]] = {
    "ids_diagnosis": ("DIAGNOSISID", "diagnosis"),
    "ids_procedures": ("PROCEDURESID", "procedures"),
    "ids_lab_result": ("LAB_RESULT_CM_ID", "lab_result"),
    "ids_lab_procedure": ("LAB_RESULT_CM_ID", "lab_procedure"),
    "ids_prescribing": ("PRESCRIBINGID", "prescribing"),
    "ids_med_admin": ("MEDADMINID", "med_admin"),
    "ids_dispensing": ("DISPENSINGID", "dispensing"),
    "ids_immunization": ("IMMUNIZATIONID", "immunization"),
    "ids_condition": ("CONDITIONID", "condition"),
    "ids_obs_clin": ("OBSCLINID", "obs_clin"),
    "ids_obs_gen": ("OBSGENID", "obs_gen"),
}


def ids_in_place(name: str, partners: Mapping[str, int]) -> Callable[[DataFrame], DataFrame]:
    """A step that adds ``omop_id`` to fact rows as crosswalk ``name`` would assign it.

    It must be given the rows the crosswalk is minted from: the whole source table, the lab
    rows with a LAB_PX for lab procedures, and the populated vital measures for vitals.
    A conversion made with ``mint_in_place`` uses it for deliveries whose fact keys are known
    to be unique, sparing the crosswalk's key shuffles and the join back to the facts.
    """
    if name == "ids_vital":
        return lambda measures: with_ids_in_place(
            measures, ["VITALID"], "omop_id", partners, offset=F.col("measure_offset"),
            group_cols=["data_type", "measure_offset"])
    if name == "ids_death_cause":
        return lambda causes: with_ids_in_place(
            causes, list(DEATH_CAUSE_KEY), "omop_id", partners, OFFSETS["death_cause"],
            hash_col=composite_key(*DEATH_CAUSE_KEY))
    key, source = FACT_KEYS[name]
    return lambda facts: with_ids_in_place(facts, [key], "omop_id", partners, OFFSETS[source])


def patient_location(lds_address_history: DataFrame, locations: DataFrame) -> DataFrame:
    """Each patient's location: the zip of the latest-starting address, greatest id on ties."""
    addr = (lds_address_history
            .where(F.col("ADDRESS_ZIP5").isNotNull())
            .withColumn("_start", parse_date("ADDRESS_PERIOD_START"))
            .where(F.col("_start").isNotNull())
            .select("partner", "PATID", F.col("ADDRESS_ZIP5").alias("zip"), "_start"))
    loc = locations.where(F.col("zip").isNotNull()).select("partner", "zip", "location_id")
    matched = addr.join(loc, ["partner", "zip"], "inner")
    best = matched.groupBy("partner", "PATID").agg(
        F.max_by("location_id", F.struct("_start", "location_id")).alias("location_id"))
    return best.select("partner", "PATID", "location_id")


def new_ids(existing: DataFrame, delivery: DataFrame, key: str, id_col: str,
            partners: Mapping[str, int], offset: int | None = None) -> DataFrame:
    """(partner, key, id) for the delivery's keys that an issued crosswalk lacks.

    A new key in bucket ``b`` with 0-based rank ``r`` among the new keys of its partner and
    bucket gets ``seq = (level + r) * 4096 + b``, where ``level`` is one past the highest level
    the partner has issued, so it cannot meet an issued id. ``offset`` must be that of the
    issued ids. A NULL key is a key like any other.
    """
    old = existing.select(F.col("partner").alias("_partner"), F.col(key).alias("_key"))
    keys = delivery.select("partner", key).distinct()
    unseen = keys.join(old, (keys["partner"] == old["_partner"]) & keys[key].eqNullSafe(old["_key"]), "left_anti")
    ids_per_level = N_BUCKETS * (100 if offset is None else 10_000)
    # One row per partner (the registry bounds it to 100 rows).
    levels = existing.groupBy("partner").agg((F.expr(f"max(`{id_col}` div {ids_per_level})") + 1).alias("_level"))
    staged = unseen.withColumn("_b", bucket_of(F.col(key))).join(F.broadcast(levels), "partner", "left")
    w = Window.partitionBy("partner", "_b").orderBy(F.col(key).asc_nulls_first())
    rank = (F.row_number().over(w) - 1).cast("long")
    seq = (F.coalesce(F.col("_level"), F.lit(0)) + rank) * F.lit(N_BUCKETS) + F.col("_b")
    return staged.select("partner", key, id_from_seq(seq, F.col("partner"), partners, offset).alias(id_col))


def merge_crosswalk(existing: DataFrame, delivery: DataFrame, key: str, id_col: str,
                    partners: Mapping[str, int], offset: int | None = None) -> DataFrame:
    """An issued crosswalk with a delivery's new keys added. Issued ids never change, and
    repeating the merge with the same delivery adds nothing."""
    return existing.select("partner", key, id_col).unionByName(
        new_ids(existing, delivery, key, id_col, partners, offset))
