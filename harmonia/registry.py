"""Partner registry: site code to the two-digit number carried in every surrogate id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partner site codes and their registry numbers, as delivered with the source extracts.
DEFAULT_PARTNERS: dict[str, int] = {
    "ARB": 1, "BLM": 2, "CDR": 3, "DLT": 4, "ELM": 5, "FRN": 6, "GRV": 7, "HZL": 8, "IVY": 9,
    "JNP": 10, "KLP": 11, "LRC": 12, "MPL": 13, "NUT": 14, "OAK": 15, "PIN": 16, "QNC": 17,
    "RWD": 18,
}


def validate_registry(partners: Mapping[str, int]) -> dict[str, int]:
    """Return the registry as a dict after checking that numbers are unique and in 0..99.

    The number becomes the last two decimal digits of every id, so a repeat would let two
    sites issue the same id.
    """
    reg = dict(partners)
    numbers = list(reg.values())
    if len(set(numbers)) != len(numbers):
        raise ValueError("partner numbers must be unique")
    if any(not (0 <= n <= 99) for n in numbers):
        raise ValueError("partner numbers must be between 0 and 99")
    return reg


def partner_number(partner: Column, partners: Mapping[str, int]) -> Column:
    """Registry number of ``partner``; an unregistered partner fails the job."""
    reg = validate_registry(partners)
    pairs = []
    for code, num in reg.items():
        pairs += [F.lit(code), F.lit(num)]
    lookup = F.try_element_at(F.create_map(*pairs), partner)
    return F.coalesce(
        lookup,
        F.raise_error(F.concat(F.lit("unregistered partner: "), F.coalesce(partner, F.lit("NULL")))),
    ).cast("long")
