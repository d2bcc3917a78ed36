"""PCORnet-to-OMOP value sets and the lookups that apply them.

The sets live in ``value_sets.tsv`` beside this module (columns value_set, key, value), in
the order they are maintained. A lookup is a map literal, so Catalyst folds it into the
generated code and no join or Python call is needed.

Lookup rule: the column is upper-cased, a NULL column uses the set's empty key ``''`` when
the set has one, and an unlisted code gives NULL. Unit sets are the exception: unit text
is case-sensitive (``h`` is hour, ``H`` is something else), so it is matched exactly.
A key repeated in a set keeps its last value; a blank value is NULL.
"""

from __future__ import annotations

import csv
import json
from functools import cache
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sets whose values are text (codes, code types, labels); all others hold concept ids.
TEXT_SETS = frozenset({
    "pcornet_code_type",
    "bp_position_diastolic_to_pb_code",
    "bp_position_systolic_to_pb_code",
    "bp_position_to_pb_code_type",
    "smoking_to_smoking_text",
    "tobacco_to_tobacco_text",
    "tobacco_type_to_tobacco_type_text",
})

# Sets matched with the exact letter case of the data.
EXACT_CASE_SETS = frozenset({"result_unit_to_unit"})


@cache
def _load() -> dict[str, dict[str, str | None]]:
    sets: dict[str, dict[str, str | None]] = {}
    text = resources.files(__package__).joinpath("value_sets.tsv").read_text(encoding="utf-8")
    reader = csv.reader(text.splitlines(), delimiter="\t", quoting=csv.QUOTE_NONE)
    next(reader)
    for row in reader:
        name, key, value = (row + ["", "", ""])[:3]
        entries = sets.setdefault(name, {})
        if name not in EXACT_CASE_SETS:
            key = key.upper()
        entries.pop(key, None)
        entries[key] = value if value != "" else None
    return sets


def value_set_names() -> list[str]:
    return sorted(_load())


def value_set(name: str) -> dict[str, str | None]:
    """The set as an ordered dict of key to value (upper-cased keys for upper-case sets)."""
    try:
        return dict(_load()[name])
    except KeyError:
        raise KeyError(f"unknown value set: {name}") from None


def _map_literal(name: str) -> Column:
    """The set as one JSON literal, which the optimizer turns into a map once. A literal for each entry
    would be analysed again in every step of a plan."""
    is_text = name in TEXT_SETS
    entries = {key: value if is_text or value is None else int(value) for key, value in value_set(name).items()}
    return F.from_json(F.lit(json.dumps(entries)), f"map<string, {'string' if is_text else 'int'}>")


def recode(column: Column | str, name: str) -> Column:
    """Look ``column`` up in value set ``name`` (see the module docstring for the rule)."""
    c = F.col(column) if isinstance(column, str) else column
    if name in EXACT_CASE_SETS:
        key = c
    else:
        key = F.upper(c)
    if "" in value_set(name):
        key = F.coalesce(key, F.lit(""))
    return F.try_element_at(_map_literal(name), key)


def recode_values(df, column: str, name: str, output: str):
    """Add ``output`` = ``recode(column, name)`` to ``df``."""
    return df.withColumn(output, recode(column, name))
