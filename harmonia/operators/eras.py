"""Eras: a patient's repeated records joined into continuous spells.

Records are first combined by start day, so a patient with very many records is a few thousand rows
at most when the days are put in order. A record joins the running era if it starts at most a given
number of days after the latest end in that era so far.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions.dates import EVENT_SENTINEL
from harmonia.functions.ids import mint_ids
from harmonia.functions.valuesets import recode

MAX_GAP = 30
#: Sources whose days of supply tell how long an exposure lasts, and the longest supply believed.
SUPPLIED, LONGEST_SUPPLY = ("PRESCRIBING", "DISPENSING"), 366


def with_era_start(days: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``era_start`` and ``gap`` to rows of (keys, start, end) with one row for each start.

    ``gap`` counts the days since the latest end before, within the era, that no row covers.
    """
    by_day = Window.partitionBy(*keys).orderBy("start")
    before = F.max("end").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.datediff("start", "__before")
    opens = F.col("__before").isNull() | (apart > max_gap)
    first = F.last(F.when(opens, F.col("start")), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return (days.withColumn("__before", before)
            .withColumns({"era_start": first, "gap": F.when(opens, 0).otherwise(F.greatest(apart - 1, F.lit(0)))}).drop("__before"))


def eras(records: DataFrame, keys: Sequence[str], id_col: str, max_gap: int = MAX_GAP, latest: Sequence[str] = ()) -> DataFrame:
    """(keys, era_start, era_end, records, gap_days) of rows with ``keys``, ``id_col``, ``start`` and ``end``.

    ``records`` counts distinct ids, so repeated rows change nothing. Each column in ``latest`` is
    carried as its greatest value in the era.
    """
    keys, most = list(keys), [F.max(c).alias(c) for c in ("end", *latest)]
    combined = records.groupBy(*keys, "start", id_col).agg(*most)
    days = with_era_start(combined.groupBy(*keys, "start").agg(*most), keys, max_gap)
    spans = days.groupBy(*keys, "era_start").agg(F.max("end").alias("era_end"), F.sum("gap").alias("gap_days"),
                                                 *[F.max(c).alias(c) for c in latest])
    counts = (combined.select(*keys, "start", id_col).join(days.select(*keys, "start", "era_start"), [*keys, "start"])
              .groupBy(*keys, "era_start").agg(F.count_distinct(id_col).alias("records")))
    return spans.join(counts, [*keys, "era_start"])


def _with_ids(found: DataFrame, key_cols: Sequence[str], id_col: str, partners: Mapping[str, int]) -> DataFrame:
    """Number eras by their key, the same way in every run."""
    rest = [F.max(c).alias(c) for c in found.columns if c not in ("partner", *key_cols)]
    return mint_ids(found, key_cols, id_col, partners, hash_col=F.concat_ws("|", *key_cols), extra_aggs=rest)


def condition_era(condition_occurrence: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    """Spells of one condition with at most 30 days between its records.

    Records without a standard concept or a known start date are left out. One that ends before it
    starts lasts for its first day. ``condition_occurrence`` is read twice: pass a stored table.
    """
    start = F.col("condition_start_date")
    records = condition_occurrence.where(F.col("condition_concept_id").isNotNull() & (start != F.lit(EVENT_SENTINEL))).select(
        "partner", "person_id", "condition_concept_id", "condition_occurrence_id", start.alias("start"),
        F.greatest(start, "condition_end_date").alias("end"))
    found = eras(records, ["partner", "person_id", "condition_concept_id"], "condition_occurrence_id").select(
        "partner", "person_id", "condition_concept_id", F.col("era_start").alias("condition_era_start_date"),
        F.col("era_end").alias("condition_era_end_date"), F.col("records").alias("condition_occurrence_count"))
    return _with_ids(found, ["person_id", "condition_concept_id", "condition_era_start_date"], "condition_era_id", partners).select(
        "partner", "condition_era_id", "person_id", "condition_concept_id", "condition_era_start_date", "condition_era_end_date",
        "condition_occurrence_count")


def last_covered_day(start: Column, end: Column, days_supply: Column, has_supply: Column) -> Column:
    """The last day of an exposure: the latest of its start, its end and the end of its supply."""
    supplied = F.when(has_supply & days_supply.between(1, LONGEST_SUPPLY), F.date_add(start, F.floor(days_supply).cast("int") - 1))
    return F.greatest(start, end, supplied)


def drug_era(drug_exposure: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    """Spells of treatment with one drug with at most 30 days between its exposures.

    ``gap_days`` are the days of the spell that no exposure covers. Exposures without a standard
    concept or a known start date are left out. ``drug_exposure`` is read twice: pass a stored table.
    """
    start = F.col("drug_exposure_start_date")
    records = drug_exposure.where(F.col("drug_concept_id").isNotNull() & (start != F.lit(EVENT_SENTINEL))).select(
        "partner", "person_id", "drug_concept_id", "drug_exposure_id", start.alias("start"),
        last_covered_day(start, F.col("drug_exposure_end_date"), F.col("days_supply"), F.col("mapped_from").isin(*SUPPLIED)).alias("end"))
    found = eras(records, ["partner", "person_id", "drug_concept_id"], "drug_exposure_id").select(
        "partner", "person_id", "drug_concept_id", F.col("era_start").alias("drug_era_start_date"), F.col("era_end").alias("drug_era_end_date"),
        F.col("records").alias("drug_exposure_count"), "gap_days")
    return _with_ids(found, ["person_id", "drug_concept_id", "drug_era_start_date"], "drug_era_id", partners).select(
        "partner", "drug_era_id", "person_id", "drug_concept_id", "drug_era_start_date", "drug_era_end_date", "drug_exposure_count", "gap_days")


def dose_era(doses: DataFrame, partners: Mapping[str, int]) -> DataFrame:
    """The longest spans in which a patient takes one constant daily dose of a drug.

    ``doses`` has partner, person_id, drug_concept_id, unit_source_value, drug_exposure_id, start, end
    and daily_dose. Doses that cover a day add up; equal rows count once. Each dose is a rise on its
    first day and a fall after its last, and running sums over these changes give every day's dose,
    to six decimals.
    """
    keys = ["partner", "person_id", "drug_concept_id", "unit_source_value"]
    amount = F.col("daily_dose").cast("decimal(38,9)")
    distinct = doses.select(*keys, "drug_exposure_id", "start", "end", amount.alias("dose")).distinct()
    change = lambda day, dose, n: F.struct(day.alias("day"), dose.alias("dose"), F.lit(n).alias("doses"))
    changes = distinct.select(*keys, F.inline(F.array(change(F.col("start"), F.col("dose"), 1), change(F.date_add("end", 1), -F.col("dose"), -1))))
    by_day = Window.partitionBy(*keys).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    taken = F.when(F.sum("doses").over(so_far) > 0, F.round(F.sum("dose").over(so_far), 6).cast("double"))
    levels = (changes.groupBy(*keys, "day").agg(F.sum("dose").alias("dose"), F.sum("doses").alias("doses"))
              .select(*keys, "day", taken.alias("dose_value"), F.date_sub(F.lead("day").over(by_day), 1).alias("until")))
    changed = ~F.col("dose_value").eqNullSafe(F.lag("dose_value").over(by_day))
    spans = (levels.withColumn("changed", changed)
             .withColumn("first", F.last(F.when(F.col("changed"), F.col("day")), ignorenulls=True).over(so_far))
             .where(F.col("dose_value").isNotNull()).groupBy(*keys, "dose_value", F.col("first").alias("dose_era_start_date"))
             .agg(F.max("until").alias("dose_era_end_date")))
    return _with_ids(spans, [*keys[1:], "dose_era_start_date"], "dose_era_id", partners).select(
        "partner", "dose_era_id", "person_id", "drug_concept_id", recode("unit_source_value", "result_unit_to_unit").alias("unit_concept_id"),
        "unit_source_value", "dose_value", "dose_era_start_date", "dose_era_end_date")
