"""Columnar table sets: the source extracts and vocabulary as Parquet, one table per name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.plans.storage import exists
from harmonia.schemas import SOURCE_COLUMNS, VOCABULARY_SCHEMAS


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """``root/name.parquet`` when that exists, else the folder ``root/name``."""
    single = f"{root.rstrip('/')}/{name}.parquet"
    return single if exists(spark, single) else f"{root.rstrip('/')}/{name}"


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    base = root.rstrip("/")
    return exists(spark, f"{base}/{name}.parquet") or exists(spark, f"{base}/{name}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table. Source tables keep text columns; a missing column is an error."""
    df = spark.read.parquet(table_path(spark, root, name))
    if name in SOURCE_COLUMNS:
        missing = [c for c in ("partner",) if c not in df.columns]
        if missing:
            raise ValueError(f"{name}: missing required columns {missing}")
    if name in VOCABULARY_SCHEMAS:
        schema = VOCABULARY_SCHEMAS[name]
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


#: Extracts delivered together in one table: the table, and the name of the extract's own key there.
COMBINED_EXTRACTS = {
    "enrollment": ("patient_extracts", None), "death": ("patient_extracts", None),
    "med_admin": ("medication_extracts", "MEDADMINID"), "dispensing": ("medication_extracts", "DISPENSINGID"),
    "immunization": ("medication_extracts", "IMMUNIZATIONID"), "condition": ("finding_extracts", "CONDITIONID"),
    "obs_clin": ("finding_extracts", "OBSCLINID"), "obs_gen": ("finding_extracts", "OBSGENID"),
    "harvest": ("release_extracts", "DATAMARTID"), "vocabulary": ("release_extracts", "vocabulary_id"),
}


def combined_extracts(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each extract of the combined tables present, with its key under the extract's own column name."""
    found = {}
    for name, (table, key) in COMBINED_EXTRACTS.items():
        if table in tables:
            rows = tables[table].where(F.col("extract") == name).drop("extract")
            found[name] = rows.withColumnRenamed("record_id", key) if key else rows
    return found


class TableSet(Mapping):
    """Lazily opened tables under one root; ``tables['diagnosis']`` reads on first use."""

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str] | None = None):
        self.spark = spark
        self.root = root
        self._names = list(names) if names is not None else None
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if not table_exists(self.spark, self.root, name):
                raise KeyError(name)
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __contains__(self, name: object) -> bool:
        return isinstance(name, str) and (name in self._cache or table_exists(self.spark, self.root, name))

    def __iter__(self):
        names = self._names if self._names is not None else [*SOURCE_COLUMNS, *VOCABULARY_SCHEMAS]
        return iter([n for n in names if n in self])

    def __len__(self) -> int:
        return sum(1 for _ in self)
