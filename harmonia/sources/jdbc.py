"""Relational databases over JDBC: parallel extracts and typed overwrite publishing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from harmonia.schemas import parse_columns

# Database column types for the model's declared types.
SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "FLOAT", "date": "DATE",
             "timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMP", "string": "VARCHAR(4000)"}


def jdbc_extract(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
                 predicates: Sequence[str] | None = None, partition_column: str | None = None,
                 lower_bound: int | None = None, upper_bound: int | None = None,
                 num_partitions: int | None = None) -> DataFrame:
    """Pull a whole table in parallel: one task per predicate, or by a numeric column range."""
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def partner_predicates(partners: Sequence[str], column: str = "SOURCE") -> list[str]:
    """One JDBC predicate per partner, in any letter case, and one for all other rows and NULL.

    Each row meets exactly one of them, so each site's rows are pulled by a task of their own.
    """
    codes = ", ".join(f"'{p.upper()}'" for p in partners)
    return [*[f"UPPER({column}) = '{p.upper()}'" for p in partners], f"{column} IS NULL OR UPPER({column}) NOT IN ({codes})"]


def column_types_ddl(spec: str, text_columns: bool = True) -> str:
    """``createTableColumnTypes`` text for a table spec; text columns may be left to the driver."""
    parts = []
    for name, dtype in [("partner", "string"), *parse_columns(spec)]:
        if dtype == "string" and not text_columns:
            continue
        parts.append(f"{name} {SQL_TYPES[dtype]}")
    return ", ".join(parts)


def jdbc_publish(df: DataFrame, url: str, table: str, spec: str | None = None,
                 properties: Mapping[str, str] | None = None, text_columns: bool = True,
                 num_partitions: int | None = None) -> None:
    """Replace ``table`` with ``df``, declaring column types from the model when ``spec`` is given."""
    writer = df.write.mode("overwrite").option("truncate", "false")
    if spec:
        writer = writer.option("createTableColumnTypes", column_types_ddl(spec, text_columns))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=dict(properties or {}))
