"""Code clean-up expressions: null flavours, measured values, procedure type and dosing text."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NULL_FLAVORS = ("NI", "UN", "OT")


def _c(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def collapse_null_flavors(column: Column | str) -> Column:
    """'OT' and 'UN' become 'NI' (case-sensitive); other codes and NULL are unchanged."""
    c = _c(column)
    return F.when(c.isin("OT", "UN"), F.lit("NI")).otherwise(c)


NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def as_number(column: Column | str) -> Column:
    """The decimal number the text reads as (surrounding blanks allowed), else NULL.

    Text such as '>100', '1,200' or 'abc' is not a number.
    """
    t = F.trim(_c(column))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_measured(column: Column | str) -> Column:
    """True when the text reads as a number that is not zero."""
    n = as_number(column)
    return n.isNotNull() & (n != 0)


def is_informative(column: Column | str) -> Column:
    """True when the code is present and is not a null flavour (case-sensitive)."""
    c = _c(column)
    return c.isNotNull() & ~c.isin(*NULL_FLAVORS)


def procedure_type(px_source: Column | str, ppx: Column | str) -> Column:
    """Type concept of a procedure record from where it came from and whether it was principal."""
    src, p = _c(px_source), _c(ppx)
    billing = (
        F.when(p == "P", F.lit(44786630))
        .when(p == "S", F.lit(44786631))
        .when(p.isNull() | p.isin(*NULL_FLAVORS), F.lit(32821))
        .otherwise(F.lit(0))
    )
    return (
        F.when(src == "OD", F.lit(32817))
        .when(src == "CL", F.lit(32810))
        .when(src == "DR", F.lit(45754907))
        .when(src == "BI", billing)
        .otherwise(F.lit(0))
        .cast("int")
    )


# Dosing phrases for RX_FREQUENCY codes (there is no code 09).
FREQUENCY_PHRASES: dict[str, str] = {
    "01": "Every day",
    "02": "Two times a day (BID)",
    "03": "Three times a day (TID)",
    "04": "Four times a day (QID)",
    "05": "Every morning",
    "06": "Every afternoon",
    "07": "Before meals",
    "08": "After meals",
    "10": "Every evening",
    "11": "Once",
}


def build_sig(frequency: Column | str, med_name: Column | str) -> Column:
    """Readable dosing instruction: the medicine name and its frequency phrase."""
    f, name = _c(frequency), _c(med_name)
    pairs: list[Column] = []
    for code, phrase in FREQUENCY_PHRASES.items():
        pairs += [F.lit(code), F.lit(phrase)]
    phrase = F.try_element_at(F.create_map(*pairs), f)
    return (
        F.when(phrase.isNotNull(), F.concat(name, F.lit(" "), phrase))
        .when(f == "UN", F.lit("Unknown"))
        .when(f == "OT", F.lit("Other"))
        .otherwise(F.lit("No information"))
    )


def composite_key(*columns: Column | str) -> Column:
    """NULL-safe, separated key text: NULL and '' differ and parts cannot run together."""
    parts = [F.coalesce(F.concat(F.lit("v"), _c(c)), F.lit("n")) for c in columns]
    return F.to_json(F.array(*parts))


def pseudonym(secret: str, partner: Column | str, key: Column | str) -> Column:
    """One-way, partner-specific token (64 hex digits) that joins across tables; NULL stays NULL.

    HMAC-SHA256 keyed by the secret, over the partner and the key separated by a control
    character, so the token cannot be recomputed or reversed without the secret. The key is read
    from a one-row table by subquery, since a literal would show in query plans and logs.
    """
    p, k = _c(partner), _c(key)
    msg = F.concat(p, F.lit("\u001f"), k)
    block = 64
    raw = secret.encode("utf-8")
    if len(raw) > block:
        import hashlib

        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(block, b"\x00")
    pads = SparkSession.active().createDataFrame(
        [(bytes(b ^ 0x36 for b in raw), bytes(b ^ 0x5C for b in raw))], "inner_pad binary, outer_pad binary")
    inner = F.unhex(F.sha2(F.concat(pads.select("inner_pad").scalar(), F.encode(msg, "UTF-8")), 256))
    outer = F.sha2(F.concat(pads.select("outer_pad").scalar(), inner), 256)
    return F.when(k.isNotNull() & p.isNotNull(), outer)
