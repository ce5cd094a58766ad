"""Tests for column expressions. The malformed and corrupt inputs are synthetic."""

from base64 import b64encode
from bisect import bisect_right
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from issuetrail.functions import arrays, dates, digests, encoding, text
from tests.support.settings import DAYLIGHT_SAVING_ZONE, session_settings


@pytest.fixture
def x(spark):
    return F.col("x")


@pytest.fixture
def check(spark):
    """Assert that an expression over column `x` maps each key of `cases` to its value."""

    def assert_cases(expression, cases, sql_type="string"):
        df = spark.createDataFrame([(case,) for case in cases], f"x {sql_type}")
        with session_settings(spark, DAYLIGHT_SAVING_ZONE):
            assert dict(df.select("x", expression).collect()) == cases

    return assert_cases


def test_parse_id_accepts_only_ascii_digits(check, x):
    rejected = [
        None,
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "-1",
        "1.0",
        "1e3",
        "x12",
        "١",
        str(2**63),
    ]
    accepted = {"0": 0, "007": 7, "0" * 30 + "5": 5, str(2**63 - 1): 2**63 - 1}
    check(text.parse_id(x), dict.fromkeys(rejected) | accepted)
    check(text.parse_id(x, max_digits=2), {"12": 12, "012": None})


def test_date_and_time_parsing_rejects_invalid_values_and_formats(check, x):
    rejected = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "0000-01-01",
        " 2024-02-09",
        "2024-02-09T",
    ]
    check(
        text.parse_date(x), dict.fromkeys(rejected) | {"2024-02-29": date(2024, 2, 29)}
    )
    rejected = [
        "2024-03-10",
        "2024-03-10 24:00:00",
        "2024-03-10 23:59:60",
        "2024-03-10 02:30:00.5",
    ]
    dst_gap_case = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    check(text.parse_time(x), dict.fromkeys(rejected) | dst_gap_case)


def test_effective_day_rounds_up_except_at_midnight(check):
    cases = {
        datetime(2024, 3, 9, 23, 59, 59, 999_999): date(2024, 3, 10),
        datetime(2024, 3, 10): date(2024, 3, 10),
        datetime(2024, 3, 10, 0, 0, 0, 1): date(2024, 3, 11),
        None: None,
    }
    check(dates.effective_day("x"), cases, "timestamp_ntz")


def test_timestamps_do_not_shift_in_dst_gap_or_before_epoch(check):
    dst_gap = datetime(2024, 3, 10, 2, 44, 5, 900)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 900)
    floor_cases = {
        dst_gap: datetime(2024, 3, 10, 2, 30),
        pre_epoch: datetime(1969, 12, 31, 23, 30),
    }
    check(dates.floor_time("x", timedelta(minutes=30)), floor_cases, "timestamp_ntz")
    format_cases = {dst_gap: "2024-03-10 02:44:05", pre_epoch: "1969-12-31 23:59:59"}
    check(dates.format_time("x"), format_cases, "timestamp_ntz")


def test_timestamps_are_truncated_to_seconds_before_subtraction(spark):
    start = datetime(2024, 1, 1, 0, 0, 0, 999_999)
    end = datetime(2024, 1, 1, 0, 0, 1)
    pairs = [(start, end), (end, start), (start, None)]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    result_df = df.select(
        dates.seconds_between("a", "b"), dates.elapsed_seconds("a", "b")
    )
    assert result_df.collect() == [(1, 1), (-1, 0), (None, None)]


def test_date_spine_never_descends(check, x):
    leap_day = date(2024, 2, 29)
    end_date = date(2024, 3, 1)
    cases = {
        leap_day: [leap_day, end_date],
        end_date: [end_date],
        date(2024, 3, 2): None,
    }
    check(dates.date_spine(x, F.lit(end_date)), cases, "date")


@pytest.mark.parametrize(
    "boundaries", [[], [3], [1, 3, 3, 6], [0, 1, 2, 4, 5, 7, 2**62]]
)
def test_boundary_search_matches_bisect_right(check, x, boundaries):
    cases = {
        value: bisect_right(boundaries, value)
        for value in [*range(-1, 9), 2**62 - 1, 2**62]
    }
    check(arrays.count_boundaries_at_or_below(boundaries, x), cases, "bigint")


def test_base64_uses_standard_encoding_without_line_wrapping(check, x):
    cases = {
        value: b64encode(value.encode()).decode()
        for value in ["", "a", "señal\r\n", "x" * 5000]
    }
    check(encoding.to_base64(x), cases | {None: None})
    check(
        encoding.from_base64(x),
        {encoded: value for value, encoded in cases.items()} | {"/w==": None},
    )
    malformed = ["QQ", "QQ=", "Q===", "QQ==QUJD", "QUJD\n", "QUJ-", "QUé"]
    check(
        encoding.is_base64(x),
        {value: value not in malformed for value in [*malformed, "", "QQ=="]},
    )


def test_malformed_base64_is_decoded_leniently(check, x):
    cases = {
        "": b"",
        "QUJD": b"ABC",
        "Q U\nJ*D": b"ABC",
        "QUJDRE": b"ABC",
        "QQ=": b"",
        "QQ==QUJD": b"A",
        "QU=DQUJD": b"A@",
        "QUJD====": b"ABC",
    }
    check(encoding.decode_base64_groups(encoding.extract_base64_groups(x)), cases)


def test_field_escaping_round_trip(check, x):
    values = ["".join(chars) for chars in product("\\tnb\t\n", repeat=4)]
    check(encoding.escape_field(x).rlike("[\t\n]"), dict.fromkeys(values, False))
    check(
        encoding.unescape_field(encoding.escape_field(x)),
        {value: value for value in values},
    )
    check(encoding.unescape_field(x), {r"\x": r"\x", "end\\": "end\\", r"\\\t": "\\\t"})


def test_digest_avoids_concatenation_collisions(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("null", "a"),
        ('a","', ""),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.select(digests.digest("a", "b")).distinct().count() == len(pairs)


def test_digest_sum_ignores_order_but_not_duplicates(spark):
    rows = [
        (group, letter)
        for group in ("aab", "aba", "abb", "ab", "b")
        for letter in group
    ]
    df = spark.createDataFrame(rows, "group string, x string")
    hashed_df = df.withColumn("digest", digests.digest("x"))
    sums = dict(hashed_df.groupBy("group").agg(digests.digest_sum("digest")).collect())
    assert sums["aab"] == sums["aba"]
    assert len(set(map(tuple, sums.values()))) == 4
