"""New cases of conditions, set against the time in which patients were observed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions.dates import EVENT_SENTINEL, parse_date
from harmonia.operators.eras import with_era_start
from harmonia.operators.keys import resolve_required
from harmonia.operators.timelines import FOREVER

PERSON = ["partner", "person_id"]


def observed_spans(enrollment: DataFrame, ids_person: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """(partner, person_id, year, start, end): each patient's observed days as spans that share no day.

    A period without a readable start does not count; one without a readable end is open.
    """
    start = F.greatest(parse_date("ENR_START_DATE"), F.when(parse_date("ENR_START_DATE").isNotNull(), F.lit(_dt.date(first_year, 1, 1))))
    end = F.least(F.coalesce(parse_date("ENR_END_DATE"), F.lit(FOREVER)), F.lit(_dt.date(last_year, 12, 31)))
    periods = enrollment.select("partner", "PATID", start.alias("start"), end.alias("end")).where("start <= end")
    periods = resolve_required(periods, ids_person, "PATID", "PATID", "person_id", "person_id")
    days = periods.groupBy(*PERSON, "start").agg(F.max("end").alias("end"))
    spans = with_era_start(days, PERSON, 0).groupBy(*PERSON, "era_start").agg(F.max("end").alias("era_end"))
    by_year = spans.withColumn("year", F.explode(F.sequence(F.year("era_start"), F.year("era_end"))))
    return by_year.select(*PERSON, "year", F.greatest("era_start", F.make_date("year", F.lit(1), F.lit(1))).alias("start"),
                          F.least("era_end", F.make_date("year", F.lit(12), F.lit(31))).alias("end"))


def condition_incidence(condition_occurrence: DataFrame, spans: DataFrame) -> DataFrame:
    """(partner, condition_concept_id, year, new_cases, days_at_risk, rate_per_1000_years), where there are new cases.

    A patient is a new case of a condition once, on the first day it is recorded, if that day is
    observed. From the next day on the patient is no longer at risk. So the days at risk are all
    observed days of the site's patients less those after an onset. Records without a standard concept
    or a known date do not count. ``spans`` are those of :func:`observed_spans`; they are read several
    times, so pass a stored table.
    """
    onsets = condition_occurrence.where(F.col("condition_concept_id").isNotNull() & (F.col("condition_start_date") != F.lit(EVENT_SENTINEL))).groupBy(
        *PERSON, "condition_concept_id").agg(F.min("condition_start_date").alias("onset"))

    # Each onset's observed days of its year so far, itself included.
    length = F.datediff("end", "start") + 1
    marks = spans.select(*PERSON, "year", F.col("start").alias("day"), "end", length.alias("days"), F.lit(0).alias("is_onset")).unionByName(
        onsets.select(*PERSON, F.year("onset").alias("year"), F.col("onset").alias("day"), F.lit(None).cast("date").alias("end"),
                      F.lit(0).alias("days"), F.lit(1).alias("is_onset")).distinct())
    so_far = Window.partitionBy(*PERSON, "year").orderBy("day", "is_onset").rowsBetween(Window.unboundedPreceding, 0)
    ahead = F.greatest(F.datediff(F.max("end").over(so_far), "day"), F.lit(0))
    until_onset = marks.select(*PERSON, F.col("day").alias("onset"), "is_onset", (F.sum("days").over(so_far) - F.coalesce(ahead, F.lit(0))).alias("until"),
                               F.coalesce(F.max("end").over(so_far) >= F.col("day"), F.lit(False)).alias("observed")).where("is_onset = 1").drop("is_onset")

    yearly = spans.groupBy(*PERSON, "year").agg(F.sum(length).alias("days"))
    years = yearly.groupBy(*PERSON).agg(F.collect_list(F.struct("year", "days")).alias("years"))
    cases = (onsets.join(until_onset, [*PERSON, "onset"]).join(years, PERSON).select("partner", "condition_concept_id", "onset", "until", "observed", F.inline("years"))
             .where(F.col("year") >= F.year("onset")))
    in_year = F.col("year") == F.year("onset")
    counts = cases.groupBy("partner", "condition_concept_id", "year").agg(
        F.count_if(in_year & F.col("observed")).alias("new_cases"), F.sum(F.col("days") - F.when(in_year, F.col("until")).otherwise(0)).alias("past")).where("new_cases > 0")
    at_risk = F.col("total") - F.col("past")
    return counts.join(yearly.groupBy("partner", "year").agg(F.sum("days").alias("total")), ["partner", "year"]).select(
        "partner", "condition_concept_id", "year", "new_cases", at_risk.alias("days_at_risk"), (F.col("new_cases") * 365250 / at_risk).alias("rate_per_1000_years"))
