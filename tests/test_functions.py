"""Tests for the distance, time and text parsing functions."""

import datetime as dt
import math

from pyspark.sql.functions import col

from geomarts.functions import clock, parsing
from geomarts.functions.geo import with_distance_km
from tests.support import assert_rows, make_dataframe, collect_sorted_rows


def test_distance_is_great_circle_and_null_for_invalid_coordinates():
    cases = [
        (0.0, 0.0, 0.0, 180.0, 6371 * math.pi),
        (30.0, 10.0, -30.0, -170.0, 6371 * math.pi),
        (-33.0, 151.0, -33.0, 151.0, 0.0),
        (0.0, 179.9995, 0.0, -179.9995, 6371 * math.radians(0.001)),
        (None, 0.0, 0.0, 0.0, None),
        (0.0, 0.0, math.nan, 0.0, None),
        (151.0, -33.0, 0.0, 0.0, None),
    ]
    coordinates_df = make_dataframe("a double, b double, c double, d double", cases)
    assert_rows(with_distance_km(coordinates_df, "a", "b", "c", "d"), cases)


def test_local_time_handles_daylight_saving_and_unknown_timezones():
    cases = [
        (
            dt.datetime(2022, 4, 2, 15, 30),
            "Australia/Sydney",
            dt.datetime(2022, 4, 3, 2, 30),
        ),
        (
            dt.datetime(2022, 4, 2, 16, 30),
            "Australia/Sydney",
            dt.datetime(2022, 4, 3, 2, 30),
        ),
        (
            dt.datetime(2022, 3, 13, 2, 30),
            "Australia/Eucla",
            dt.datetime(2022, 3, 13, 11, 15),
        ),
        (dt.datetime(2022, 1, 1), "Australia/Atlantis", None),
        (dt.datetime(2022, 1, 1), "", None),
        (dt.datetime(2022, 1, 1), None, None),
        (None, "UTC", None),
    ]
    timestamps_df = make_dataframe("message_ts timestamp_ntz, timezone string", cases)
    assert_rows(clock.with_local_time(timestamps_df), cases)
    assert_rows(clock.with_local_time(timestamps_df.repartition(2)), cases)


def test_processing_time_accepts_any_timezone_and_defaults_to_now():
    adelaide_df = make_dataframe("timezone string", [("Australia/Adelaide",)])
    as_of = dt.datetime(2024, 2, 15, 2, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert collect_sorted_rows(
        clock.with_processing_time(adelaide_df, as_of=as_of)
    ) == [
        (
            "Australia/Adelaide",
            dt.datetime(2024, 2, 15),
            dt.datetime(2024, 2, 15, 10, 30),
        )
    ]
    before = clock.utc_instant()
    [(processed_at,)] = collect_sorted_rows(
        clock.with_processing_time(adelaide_df), "processed_dttm"
    )
    assert before <= processed_at <= clock.utc_instant()


def test_calendar_uses_iso_week_with_calendar_year():
    new_year = dt.date(2022, 1, 1)
    assert_rows(
        clock.with_calendar(make_dataframe("date date", [(new_year,)])),
        [(new_year, 2022, 1, 52)],
    )


def test_time_buckets_have_equal_width_before_and_after_epoch():
    cases = [
        (dt.datetime(1969, 12, 31, 23, 29, 59), -2),
        (dt.datetime(1969, 12, 31, 23, 59, 59, 999999), -1),
        (dt.datetime(1970, 1, 1), 0),
        (dt.datetime(1970, 1, 1, 0, 30), 1),
    ]
    assert_rows(
        make_dataframe("ts timestamp_ntz", cases).select(
            "ts", clock.time_bucket("ts", 30)
        ),
        cases,
    )


def test_timestamps_are_parsed_strictly():
    # The malformed values are synthetic.
    malformed = [
        "",
        "n/a",
        "2022-06-31 08:15:00",
        "2022-06-22",
        "2022-06-22 08:15:60",
        None,
    ]
    malformed += [
        "2022-06-22 08:15:00\n",
        "2022-06-22 08:15:00.",
        "0000-01-01 00:00:00",
    ]
    cases = [
        ("2022-06-22 08:15:00", dt.datetime(2022, 6, 22, 8, 15)),
        ("2022-06-22T08:15:00.5Z", dt.datetime(2022, 6, 22, 8, 15, 0, 500000)),
        ("2022-06-22 08:15:00.999999999", dt.datetime(2022, 6, 22, 8, 15, 0, 999999)),
        *((text, None) for text in malformed),
    ]
    parsed = parsing.parse_utc_timestamp(col("text"))
    assert_rows(make_dataframe("text string", cases).select("text", parsed), cases)


def test_parse_decimal_accepts_decimal_comma_and_rejects_unsupported_formats():
    cases = [("-33,87", -33.87), ("+151.21", 151.21), ("7", 7.0)]
    cases += [
        (text, None) for text in ("NaN", "−33,8", "1e3", "1,", ",5", "1,2,3", "", None)
    ]
    parsed = parsing.parse_decimal(col("text"))
    assert_rows(make_dataframe("text string", cases).select("text", parsed), cases)


def test_fields_are_split_outside_quotes_only():
    long_name = 'a""b' * 20_000
    cases = [
        (" a ;;b", ["a", "", "b"]),
        ('"x; y" ; " ""z"" "', ["x; y", '"z"']),
        ('"open;1', ['"open', "1"]),
        ('in"side;"a"b', ['in"side', '"a"b']),
        (f'"{long_name}";1', [long_name.replace('""', '"'), "1"]),
    ]
    fields = parsing.split_semicolon_fields(col("line"))
    assert_rows(make_dataframe("line string", cases).select("line", fields), cases)
