"""Distinct patients per site, domain and concept, with all subtotals, from stored sketches.

Each delivery adds one sketch for every (partner, domain, concept) it holds. Sketches of the same
patients merge into one that counts them once, so subtotals and later deliveries need no second look
at the rows, and taking in a delivery twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Each routed table's domain and standard concept column.
COUNTED = {
    "condition_occurrence": ("Condition", "condition_concept_id"), "procedure_occurrence": ("Procedure", "procedure_concept_id"),
    "measurement": ("Measurement", "measurement_concept_id"), "observation": ("Observation", "observation_concept_id"),
}
#: The columns that each level of the result is grouped by.
LEVELS = (("partner", "domain_id", "concept_id"), ("partner", "domain_id"), ("partner",), ("domain_id", "concept_id"), ("domain_id",), ())
#: Sketches with 2^14 registers have a standard error of 0.8 %.
PRECISION = 14


def add_delivery(tables: Mapping[str, DataFrame], path: str) -> None:
    """Add the patients in a delivery's routed tables to the sketches stored in ``path``."""
    rows = [tables[name].select("partner", F.lit(domain).alias("domain_id"), F.col(concept).alias("concept_id"), "person_id")
            for name, (domain, concept) in COUNTED.items() if name in tables]
    sketches = reduce(DataFrame.union, rows).where("person_id is not null").groupBy("partner", "domain_id", "concept_id").agg(
        F.hll_sketch_agg("person_id", PRECISION).alias("patients"))
    sketches.write.mode("append").parquet(path)


def patient_counts(spark: SparkSession, path: str) -> DataFrame:
    """(level, partner, domain_id, concept_id, approx_patients) over all deliveries in ``path``.

    ``level`` names the columns of a row's group, or is 'all'; the other columns are NULL. A NULL concept
    is a group of its own.
    """
    finest = spark.read.parquet(path).groupBy("partner", "domain_id", "concept_id").agg(F.hll_union_agg("patients").alias("patients"))
    levels = F.explode(F.array(*[F.struct(F.lit(",".join(level) or "all").alias("level"), *[
        (F.col(c) if c in level else F.lit(None).cast(t)).alias(c) for c, t in (("partner", "string"), ("domain_id", "string"), ("concept_id", "int"))])
        for level in LEVELS])).alias("group")
    return (finest.select(levels, "patients").groupBy("group").agg(F.hll_union_agg("patients").alias("patients"))
            .select("group.*", F.hll_sketch_estimate("patients").cast("double").alias("approx_patients")))
