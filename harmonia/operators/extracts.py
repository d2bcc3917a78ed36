"""Site-level extract helpers: one site's rows, facility and partner lists, linked patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.functions.codes import pseudonym

LINKAGE_SITE = "LNK"


def partner_extract(table: DataFrame, site_code: str) -> DataFrame:
    """Rows whose SOURCE equals ``site_code`` exactly; the delivering partner plays no part."""
    return table.where(F.col("SOURCE") == F.lit(site_code))


def linked_patient_extract(demographic: DataFrame, linkage: DataFrame, site_code: str) -> DataFrame:
    """Patients of ``site_code`` whom the linkage table marks as found there."""
    flag = f"found_in_{site_code.lower()}"
    linked = linkage.where(F.col(flag) == "1").select("PATID")
    return demographic.where(F.col("partner") == site_code).join(linked, "PATID", "left_semi")


def distinct_facilities(encounter: DataFrame) -> DataFrame:
    return encounter.select("partner", "FACILITYID").distinct()


def list_partners(demographic: DataFrame) -> DataFrame:
    """Distinct site codes written in patient rows, without the linkage site and NULL."""
    return demographic.select("SOURCE").where(
        F.col("SOURCE").isNotNull() & (F.col("SOURCE") != LINKAGE_SITE)).distinct()


def pseudonymize_ids(tables: list[DataFrame], secret: str, key: str = "PATID") -> DataFrame:
    """One token per distinct (partner, key) found in the tables; NULL keys get no row."""
    keys = None
    for t in tables:
        k = t.select("partner", key).where(F.col(key).isNotNull())
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct()
    return keys.withColumn("token", pseudonym(secret, F.col("partner"), F.col(key)))


def pseudonymize_columns(df: DataFrame, columns: list[str], secret: str) -> DataFrame:
    """Replace id columns in place by their partner-specific tokens; NULL stays NULL."""
    for c in columns:
        df = df.withColumn(c, pseudonym(secret, F.col("partner"), F.col(c)))
    return df
