"""Hand-computed cases for the column rules, on small rows built here (odd ones included)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harmonia.functions import codes, dates
from harmonia.functions.valuesets import recode, value_set


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_gender_lookup_upper_cases_and_uses_empty_key_for_null(spark):
    assert one_column(spark, ["F", "m", "UN", None, "X"], lambda c: recode(c, "gender")) == [
        8532, 8507, 4214687, 0, None]


def test_units_match_exact_case(spark):
    assert one_column(spark, ["mg/dL", "%", "h", "H", "MG/DL", None],
                      lambda c: recode(c, "result_unit_to_unit")) == [8840, 8554, 8505, 8518, None, None]


def test_value_sets_keep_last_repeat_and_blank_as_null():
    assert value_set("result_unit_to_unit")["s"] == "9212"
    assert value_set("place_of_service")["HOSPITAL_TRAUMA_CENTER"] is None


def test_code_types_include_both_icd9_vocabularies(spark):
    got = one_column(spark, ["ICD10CM", "ICD9CM", "ICD9Proc", "NUCC", None],
                     lambda c: F.coalesce(recode(c, "pcornet_code_type"), F.lit("NI")))
    assert got == ["10", "09", "09", "NI", "NI"]


def test_collapse_null_flavors(spark):
    assert one_column(spark, ["OT", "UN", "10", None, "ot"], codes.collapse_null_flavors) == [
        "NI", "NI", "10", None, "ot"]


def test_measured_values(spark):
    assert one_column(spark, ["70.5", "0.5", "0", "0.0", "abc", None, " 12 ", ">100", "1,200"],
                      codes.is_measured) == [True, True, False, False, False, False, True, False, False]


def test_informative_codes(spark):
    assert one_column(spark, ["BLD", "NI", "UN", "OT", "ni", None], codes.is_informative) == [
        True, False, False, False, True, False]


def test_event_dates(spark):
    got = one_column(spark, ["2020-1-5", "2020-02-30", "2020-01-05 10:00:00", None, "2020/01/05",
                             " 2020-01-05", "20201-01-05", "0000-01-05"], dates.normalize_date)
    s = dt.date(1900, 1, 1)
    assert got == [dt.date(2020, 1, 5), s, s, s, s, s, s, s]


def test_event_datetimes(spark):
    df = spark.createDataFrame([("2020-01-05", "7:05"), ("2020-01-05", "25:00"), ("bad", "07:05"),
                                ("2020-01-05", "07:05:30"), ("2020-01-05", None), ("2020-01-05", "07:05:60")],
                               "d string, t string")
    got = [r[0] for r in df.select(dates.normalize_datetime("d", "t")).collect()]
    assert got == [dt.datetime(2020, 1, 5, 7, 5), dt.datetime(2020, 1, 5), dt.datetime(1900, 1, 1),
                   dt.datetime(2020, 1, 5, 7, 5, 30), dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 5)]


def test_default_time(spark):
    assert one_column(spark, ["07:05", None], dates.default_time) == ["07:05", "00:00:00"]


def test_birth_dates(spark):
    df = spark.createDataFrame([("1984-07-09",), (None,), ("1984-13-01",)], "c string")
    parts = dates.split_birth_date("c")
    got = [tuple(r) for r in df.select(parts["year_of_birth"], parts["month_of_birth"], parts["day_of_birth"],
                                       parts["birth_datetime"]).collect()]
    assert got == [(1984, 7, 9, dt.datetime(1984, 7, 9)), (1800, 1, 1, dt.datetime(1800, 1, 1)),
                   (1800, 1, 1, dt.datetime(1800, 1, 1))]


def test_split_timestamps(spark):
    df = spark.createDataFrame([("2020-1-05 07:05:09",), ("2020-01-05T10:00:00",), ("2020-01-05",), (None,),
                                ("2020-02-30 10:00:00",)], "c string")
    parts = dates.split_timestamp("c")
    got = [tuple(r) for r in df.select(parts["date"], parts["time"]).collect()]
    assert got == [(dt.date(2020, 1, 5), "07:05:09"), (None, None), (None, None),
                   (None, None), (None, None)]


def test_mixed_dates(spark):
    got = one_column(spark, ["2020-01-05", "2020/1/5", "01/05/2020", "2020-1-5 7:05:00", "5-JAN-2020", "NULL", "", None, "2021-02-30"],
                     dates.standardize_mixed_date)
    d = dt.date(2020, 1, 5)
    assert got == [d, d, d, d, None, None, None, None, None]


def test_procedure_type(spark):
    df = spark.createDataFrame([("BI", "P"), ("BI", None), ("BI", "X"), ("od", None), ("OD", None),
                                ("BI", "S"), ("DR", "P")], "s string, p string")
    got = [r[0] for r in df.select(codes.procedure_type("s", "p")).collect()]
    assert got == [44786630, 32821, 0, 0, 32817, 44786631, 45754907]


def test_sig(spark):
    df = spark.createDataFrame([("11", "drug"), ("11", None), ("09", "drug"), ("UN", None), ("OT", "x"),
                                (None, "x")], "f string, n string")
    got = [r[0] for r in df.select(codes.build_sig("f", "n")).collect()]
    assert got == ["drug Once", None, "No information", "Unknown", "Other", "No information"]


def test_composite_key_separates_parts_and_nulls(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("1", None), ("1", "")], "a string, b string")
    keys = [r[0] for r in df.select(codes.composite_key("a", "b")).collect()]
    assert len(set(keys)) == 4 and all(k is not None for k in keys)


def test_pseudonym_is_a_keyed_hash_whose_key_no_plan_shows(spark):
    import hashlib
    import hmac

    secret = "made-up key for this test"
    df = spark.createDataFrame([("ARB", "7")], "p string, k string").select(codes.pseudonym(secret, "p", "k"))
    assert df.first()[0] == hmac.new(secret.encode(), b"ARB\x1f7", hashlib.sha256).hexdigest()
    plan = df._jdf.queryExecution().toString().lower()
    pad = bytes(b ^ 0x36 for b in secret.encode())
    assert pad.hex() not in plan and pad.decode().lower() not in plan and secret not in plan


def test_pseudonym_laws(spark):
    df = spark.createDataFrame([("ARB", "007"), ("BLM", "007"), ("ARB", "7"), ("ARB", None)], "p string, k string")
    a = [r[0] for r in df.select(codes.pseudonym("secret one", "p", "k")).collect()]
    b = [r[0] for r in df.select(codes.pseudonym("secret two", "p", "k")).collect()]
    again = [r[0] for r in df.select(codes.pseudonym("secret one", "p", "k")).collect()]
    assert a == again and a[3] is None
    assert len(set(a[:3])) == 3 and all(len(t) == 64 and t == t.lower() for t in a[:3])
    assert not set(a[:3]) & set(b[:3])


@settings(max_examples=60, deadline=None)
@given(st.one_of(
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(
        lambda d: f"{d.year:04d}-{d.month}-{d.day}"),
    st.from_regex(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\Z"),
    st.text(alphabet="0123456789-/ :T", max_size=12),
))
def test_dates_agree_with_strptime(spark, text):
    try:
        want = dt.datetime.strptime(text, "%Y-%m-%d").date()
        if len(text.split("-")[0]) != 4:
            want = None
    except ValueError:
        want = None
    got = spark.createDataFrame([(text,)], "c string").select(dates.parse_date("c")).collect()[0][0]
    assert got == want
