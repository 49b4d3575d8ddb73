from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tests.support import column
from watchmill.functions import measures, parsing, text, times
from watchmill.functions.sql import literal


@pytest.fixture
def assert_maps(frame):
    """Provide an assertion that an expression on column ``v`` maps inputs to expected outputs."""

    def check(expression: str, cases: dict, data_type: str = "STRING") -> None:
        df = frame(f"place INT, v {data_type}", list(enumerate(cases))).repartition(1)
        results = column(
            df.selectExpr("place", f"{expression} AS result"), "result", "place"
        )
        assert dict(zip(cases, results, strict=True)) == cases

    return check


def test_missing_tokens_are_matched_exactly(assert_maps):
    unchanged = {value: value for value in (" NA", "na", "NONE", " ", "0", "#N/A N/A ")}
    assert_maps(
        text.null_if_missing("v"),
        dict.fromkeys([None, *text.MISSING_TOKENS]) | unchanged,
    )


def test_trim_removes_all_unicode_whitespace_and_preserves_other_characters(
    assert_maps,
):
    cases = {f"{space}a b": "a b" for space in text.WHITE_SPACE}
    cases |= {f"a b{space}": "a b" for space in text.WHITE_SPACE}
    cases |= {
        value: value for value in ("", "voilà", "\u200bx\u200b", "\x1fx", "~x~", None)
    }
    assert_maps(text.trim_whitespace("v"), cases | {" \t\u3000": ""})


def test_standardise_spelling_preserves_unmapped_values(assert_maps):
    expression = text.standardise_spelling("v", ["Smart TV"], {"Telly": "Smart TV"})
    assert_maps(
        expression,
        {"SMART tv": "Smart TV", "telly": "Smart TV", "tV": "tV", None: None},
    )


def test_to_number_accepts_only_finite_ascii_numbers(assert_maps):
    valid = {"12": 12.0, "+1.": 1.0, "-.5": -0.5, "1.5E2": 150.0}
    invalid = [
        "",
        ".",
        "1e",
        "inf",
        "NaN",
        "1e999",
        "12d",
        "0x1p3",
        "1,204",
        "٣",
        "47 mins",
        "1\n",
    ]
    assert_maps(parsing.to_number("v"), valid | dict.fromkeys(invalid))


def test_to_decimal_rounds_half_away_from_zero(assert_maps):
    rounded = {"1.005": "1.01", "-2.675": "-2.68", "1.2e3": "1200", "1e-999999999": "0"}
    overflow_cases = dict.fromkeys(["99999999.995", "1e999999999"])
    cases = {raw: Decimal(expected) for raw, expected in rounded.items()}
    assert_maps(parsing.to_decimal("v"), cases | overflow_cases)


def test_to_date_accepts_only_valid_iso_dates(assert_maps):
    invalid = [
        "2025-02-29",
        "2025-3-01",
        "2025-03",
        "0000-01-01",
        "2025-03-01 00:00:00",
        "01/03/2025",
    ]
    assert_maps(
        parsing.to_date("v"), {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_to_timestamp_rejects_invalid_values_and_ignores_dst(assert_maps):
    invalid = [
        "2025-03-01T10:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 23:59:60",
        "2025-03-01",
    ]
    dst_gap_case = {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)}
    assert_maps(parsing.to_timestamp("v"), dst_gap_case | dict.fromkeys(invalid))


def test_timestamps_with_offsets_are_converted_to_utc(assert_maps):
    cases = {
        "2025-06-01T10:00:00": datetime(2025, 6, 1, 10),
        "2025-06-01T10:00:00.5Z": datetime(2025, 6, 1, 10, 0, 0, 500000),
        "2025-06-01T01:00:00+05:30": datetime(2025, 5, 31, 19, 30),
        "2025-06-01T23:45:00.000001-00:30": datetime(2025, 6, 2, 0, 15, 0, 1),
    }
    invalid = [
        "2025-06-01 10:00:00Z",
        "2025-06-01T10:00:00.1234567Z",
        "2025-06-01T10:00:00+0530",
    ]
    assert_maps(parsing.to_utc_timestamp("v"), cases | dict.fromkeys(invalid))


def test_rates_use_half_up_rounding(assert_maps):
    cases = {800: 0.0013, 32: 0.0313, 3: 0.3333, 0: None, None: None}
    assert_maps(measures.rounded_rate("1L", "v"), cases, "BIGINT")


def test_time_buckets_align_to_midnight(assert_maps):
    cases = {
        datetime(2025, 3, 9, 2, 44, 59): datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 45): datetime(1969, 12, 31, 23, 45),
    }
    assert_maps(times.time_bucket_start("v", 15), cases, "TIMESTAMP_NTZ")


@pytest.mark.parametrize(
    "value", ["it's", "a\\", "' OR '1'='1", "${env:HOME}", "a\nb", "\\u0041"]
)
def test_string_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_timezone_aware_literals_are_converted_to_utc(spark):
    noon_utc_plus_2 = datetime(2025, 6, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).selectExpr(literal(noon_utc_plus_2)).first()[0].hour == 10
