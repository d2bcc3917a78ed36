"""DuckDB SQL text for the column rules, used by the reference SQL that checks each query."""

from __future__ import annotations

from harmonia.functions.valuesets import EXACT_CASE_SETS, TEXT_SETS, value_set

DATE_RE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIME_RE = "([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?"


def q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def recode_sql(col: str, name: str) -> str:
    """CASE expression looking ``col`` up in value set ``name``."""
    key = col if name in EXACT_CASE_SETS else f"upper({col})"
    key = f"coalesce({key}, '')" if "" in value_set(name) else key
    whens = []
    for k, v in value_set(name).items():
        val = "NULL" if v is None else (q(v) if name in TEXT_SETS else str(int(v)))
        whens.append(f"WHEN {q(k)} THEN {val}")
    cast = "VARCHAR" if name in TEXT_SETS else "INTEGER"
    return f"CAST(CASE {key} {' '.join(whens)} END AS {cast})"


def parse_date_sql(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{DATE_RE}') AND NOT starts_with({col}, '0000') "
            f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END)")


def date_sql(col: str, sentinel: str = "1900-01-01") -> str:
    return f"coalesce({parse_date_sql(col)}, DATE '{sentinel}')"


def midnight_sql(col: str, sentinel: str = "1900-01-01") -> str:
    return f"CAST({date_sql(col, sentinel)} AS TIMESTAMP)"


def datetime_sql(date_col: str, time_col: str) -> str:
    d = parse_date_sql(date_col)
    h = f"TRY_CAST(regexp_extract({time_col}, '^{TIME_RE}$', 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({time_col}, '^{TIME_RE}$', 2) AS INTEGER)"
    s = f"coalesce(TRY_CAST(nullif(regexp_extract({time_col}, '^{TIME_RE}$', 4), '') AS INTEGER), 0)"
    valid = f"(regexp_full_match({time_col}, '{TIME_RE}') AND {h} <= 23 AND {m} <= 59 AND {s} <= 59)"
    with_time = f"(CAST({d} AS TIMESTAMP) + to_hours({h}) + to_minutes({m}) + to_seconds({s}))"
    return (f"(CASE WHEN {d} IS NULL THEN TIMESTAMP '1900-01-01 00:00:00' "
            f"WHEN {valid} THEN {with_time} ELSE CAST({d} AS TIMESTAMP) END)")


def time_sql(col: str) -> str:
    return f"coalesce(nullif({col}, ''), '00:00:00')"


def number_sql(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END)")


def collapse_sql(col: str) -> str:
    return f"(CASE WHEN {col} IN ('OT', 'UN') THEN 'NI' ELSE {col} END)"
