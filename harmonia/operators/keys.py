"""Key resolution joins between facts and id crosswalks, always within one partner."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows with a NULL optional key never match; they are spread over this many hash groups
# so that a mostly-NULL key (visits, providers) does not pile into one join task.
NULL_SPREAD = 256


def resolve_required(facts: DataFrame, xwalk: DataFrame, fact_key: str, xwalk_key: str,
                     id_col: str, alias: str) -> DataFrame:
    """Inner join on (partner, key): facts whose key has no id are dropped."""
    x = xwalk.select("partner", F.col(xwalk_key).alias(fact_key), F.col(id_col).alias(alias))
    return facts.join(x, ["partner", fact_key], "inner")


# A fact's own ids: a stored crosswalk, or a step that mints them on the fact rows in place.
OwnIds = DataFrame | Callable[[DataFrame], DataFrame]


def resolve_own(facts: DataFrame, own: OwnIds, key_cols: Sequence[str], id_col: str, alias: str,
                null_safe: bool = False) -> DataFrame:
    """The fact's own id as ``alias``; facts whose key has none are dropped.

    A crosswalk is joined on (partner, *key_cols), NULL-safe in every key part when
    ``null_safe``. A minting step must see the rows the crosswalk would be minted from, so it
    is applied before any other filter or join, and gives the same ids.
    """
    key_cols = list(key_cols)
    if not isinstance(own, DataFrame):
        df = own(facts).withColumnRenamed(id_col, alias)
        if not null_safe:
            for c in key_cols:
                df = df.where(F.col(c).isNotNull())
        return df
    o = own.select(F.col("partner").alias("_o_partner"), *[F.col(c).alias(f"_o_{c}") for c in key_cols],
                   F.col(id_col).alias(alias))
    cond = facts["partner"] == o["_o_partner"]
    for c in key_cols:
        cond = cond & (facts[c].eqNullSafe(o[f"_o_{c}"]) if null_safe else facts[c] == o[f"_o_{c}"])
    return facts.join(o, cond, "inner").drop("_o_partner", *[f"_o_{c}" for c in key_cols])


# Columns preferred for spreading NULL-key rows: a fact's own id when it already has one.
SPREAD_PREFERENCE = ("common_id", "drug_exposure_id", "visit_occurrence_id", "address_id", "care_site_id",
                     "person_id")


def resolve_optional(facts: DataFrame, xwalk: DataFrame, fact_key: str, xwalk_key: str,
                     id_col: str, alias: str, spread_by: list[str] | None = None) -> DataFrame:
    """Left join on (partner, key): an unmatched or NULL key gives a NULL id.

    Rows with a NULL key are spread by a hash of ``spread_by`` (by default the fact's own id),
    so that only the columns the query needs are read.
    """
    if spread_by is None:
        spread_by = [next((c for c in SPREAD_PREFERENCE if c in facts.columns), facts.columns[0])]
    # The crosswalk's spread is always 0, but computed from the row rather than a literal:
    # the optimizer folds a literal into a filter, which would drop it from the join keys and
    # send every NULL-key row of a partner to one task again.
    x = xwalk.select(
        F.col("partner").alias("_x_partner"),
        F.col(xwalk_key).alias("_x_key"),
        F.pmod(F.xxhash64(F.col(xwalk_key)), F.lit(1)).cast("int").alias("_x_spread"),
        F.col(id_col).alias(alias),
    )
    spread = F.when(F.col(fact_key).isNull(),
                    F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(NULL_SPREAD)).cast("int")
                    ).otherwise(F.lit(0))
    f = facts.withColumn("_f_spread", spread)
    cond = ((f["partner"] == x["_x_partner"]) & (f[fact_key] == x["_x_key"])
            & (f["_f_spread"] == x["_x_spread"]))
    return f.join(x, cond, "left").drop("_x_partner", "_x_key", "_x_spread", "_f_spread")


def append_extra_columns(mapped: DataFrame, source: DataFrame, mapped_key: str, source_key: str) -> DataFrame:
    """Widen ``mapped`` with every ``source`` column it lacks, joined back on the key (inner).

    Both join columns are dropped; ``partner`` is part of the key.
    """
    extra = [c for c in source.columns if c not in mapped.columns and c not in ("partner", source_key)]
    s = source.select("partner", F.col(source_key).alias("_src_key"), *extra)
    m = mapped.withColumnRenamed(mapped_key, "_src_key")
    return m.join(s, ["partner", "_src_key"], "inner").drop("_src_key")
