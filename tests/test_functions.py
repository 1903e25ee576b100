"""Edge cases for the formatting functions. The unusual names and IDs are synthetic test data."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from feedwright.functions import codes, money, text, times
from feedwright.periods import TimeWindow, parse_time
from feedwright.plans import bookings, pets
from tests.support import parse_timestamp, make_df


def assert_expression_results(spark, schema, expression, cases):
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = [
        row[0] for row in make_df(spark, schema, inputs).select(expression).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_canonicalize_name(spark):
    cases = {
        "Mr. Bo": "MRBO",
        "a b": "A B",
        "a  b": "AB",
        "O'Mal": "O'MAL",
        " rex ": " REX ",
        "Émé Lu": "ÉMLU",
    }
    cases |= {"Straße": "STRASSE", "Bo 🐾 x": "BO X"} | dict.fromkeys(
        ["!!!", "ムギ", " ", "", None], "BLANK"
    )
    assert_expression_results(
        spark, "name string", text.canonicalize_name("name"), cases
    )


def test_only_ascii_whitespace_is_collapsed(spark):
    cases = {" a \t\r\n\x0b\fb ": " a b ", "a\xa0\xa0b": "a\xa0\xa0b", None: ""}
    assert_expression_results(
        spark, "note string", text.collapse_whitespace("note"), cases
    )


def test_parse_digits(spark):
    cases = {"42": 42, "0" * 40 + "42": 42, "9223372036854775807": 2**63 - 1}
    cases |= dict.fromkeys(
        [
            "9223372036854775808",
            "+42",
            " 42",
            "42\n",
            "4-2",
            "4e2",
            "42.0",
            "٤٢",
            "",
            None,
        ]
    )
    assert_expression_results(spark, "id string", text.parse_digits(col("id")), cases)


def test_active_text_uses_three_valued_logic(spark):
    cases = {
        (True, True): "true",
        (True, False): "false",
        (False, None): "false",
        (True, None): "",
        (None, None): "",
    }
    assert_expression_results(
        spark, "active_flag boolean, pet_active boolean", pets.active_text(), cases
    )


def test_prices_round_half_to_even(spark):
    formatted_prices = {
        "0.005": "0.00",
        "0.015": "0.02",
        "999.995": "1,000.00",
        "-1234567.125": "-1,234,567.12",
    }
    cases = {
        Decimal(price): expected for price, expected in formatted_prices.items()
    } | {None: None}
    assert_expression_results(
        spark, "price decimal(12,3)", money.format_price("price"), cases
    )


def test_booking_channel_ignores_case_but_not_spaces(spark):
    cases = {
        "store": "IN-STORE",
        "Online Mobile": "DIGITAL",
        "src": "SRC",
        "Online ": "OTHER",
        None: "OTHER",
    }
    assert_expression_results(
        spark, "creation_channel string", bookings.booking_channel(), cases
    )


def test_walk_in_flag_compares_whole_seconds(spark):
    created_at = parse_timestamp("2021-03-14 01:58:00.900")
    flags_by_start = {"02:02:59.999": 1, "02:03:00": 0, "01:00:00": 1}
    cases = {
        (created_at, parse_timestamp(f"2021-03-14 {start}")): flag
        for start, flag in flags_by_start.items()
    } | {(created_at, None): 0}
    schema = "created_date timestamp_ntz, sched_start_time timestamp_ntz"
    assert_expression_results(
        spark, schema, codes.to_int_flag(bookings.is_walk_in()), cases
    )


def test_store_time_does_not_observe_dst(spark):
    cases = {
        parse_timestamp("2021-01-01 06:59:59.999999"): "2020-12-31 23:59:59",
        parse_timestamp("2021-03-14 09:30:00"): "2021-03-14 02:30:00",
        parse_timestamp("2021-07-01 07:00:00"): "2021-07-01 00:00:00",
        None: "",
    }
    assert_expression_results(
        spark, "utc timestamp_ntz", bookings.format_store_time("utc"), cases
    )


def test_store_time_uses_historical_timezone_rules_before_1968(spark):
    cases = {
        parse_timestamp("1967-07-01 12:00:00"): "1967-07-01 06:00:00",
        parse_timestamp("1968-07-01 12:00:00"): "1968-07-01 05:00:00",
    }
    assert_expression_results(
        spark, "utc timestamp_ntz", bookings.format_store_time("utc"), cases
    )


def test_epoch_seconds_are_floored_before_and_after_1970(spark):
    cases = {
        parse_timestamp("1970-01-01 00:00:01.9"): 1,
        parse_timestamp("1969-12-31 23:59:59.5"): -1,
        None: None,
    }
    assert_expression_results(
        spark, "time timestamp_ntz", times.to_epoch_seconds("time"), cases
    )


@pytest.mark.parametrize(
    "value",
    [
        "2021-04-30",
        "2021-4-30 2:00:00",
        "2021-02-30 02:00:00",
        "2021-04-30 02:00:00.5",
        "",
    ],
)
def test_parse_time_rejects_malformed_timestamps(value):
    with pytest.raises(ValueError):
        parse_time(value)


def test_parse_time_can_ignore_scheduler_suffix():
    assert parse_time(
        "2021-04-30 02:00:00.123+00:00", ignore_suffix=True
    ) == parse_timestamp("2021-04-30 02:00:00")


def test_window_must_start_before_it_ends():
    with pytest.raises(ValueError):
        TimeWindow(parse_timestamp("2021-04-01"), parse_timestamp("2021-04-01"))


def test_months_cover_a_window_without_gaps():
    months = TimeWindow(
        parse_timestamp("2020-11-15 12:00:00"), parse_timestamp("2021-01-10")
    ).months()
    boundaries = [
        parse_timestamp("2020-11-15 12:00:00"),
        parse_timestamp("2020-12-01"),
        parse_timestamp("2021-01-01"),
        parse_timestamp("2021-01-10"),
    ]
    assert list(months) == [
        TimeWindow(*pair) for pair in zip(boundaries, boundaries[1:])
    ]
