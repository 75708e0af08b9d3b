"""Edge-case tests for column expressions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditloom.functions import clock, coercion, scores, severity, text
from auditloom.operators.relational import create_local_df
from auditloom.sources.source_tables import cast_to_strings
from tests.builders import at, values


def check(
    spark, function: Callable[..., Column], arg_types: list[str], expected: dict
) -> None:
    """Assert that `function` maps each key of `expected` (a tuple if multi-arg) to its value."""
    arg_names = [f"a{index}" for index in range(len(arg_types))]
    schema = ", ".join(["n int", *map(" ".join, zip(arg_names, arg_types))])
    rows = [
        (n, *(key if len(arg_types) > 1 else [key])) for n, key in enumerate(expected)
    ]
    # The shuffle forces code generation instead of constant folding.
    input_df = create_local_df(spark, rows, schema).repartition(1)
    actual = values(input_df.select("n", function(*map(F.col, arg_names))))
    assert {key: value for key, (_, value) in zip(expected, actual)} == expected


def test_to_count_truncates_numbers_and_defaults_to_zero(spark):
    numbers = {
        "7": 7,
        " 2.7\t": 2,
        "-2.7": -2,
        "+3": 3,
        "1e1": 10,
        "25E-1": 2,
        "5.": 5,
        ".5e1": 5,
    }
    limits = {"9223372036854775807": 2**63 - 1, "-9223372036854775808": -(2**63)}
    invalid = [
        "Three",
        "2d",
        "1,200",
        "NaN",
        "Infinity",
        "",
        None,
        "0x1F",
        "٣",
        "1e",
        ".",
    ]
    too_large = ["9223372036854775808", "1e19", "1e400"]
    numbers |= {
        f"0.{'9' * 20}e0": 0,
        f"-1{'9' * 50}e-50": -1,
        f"0.{'0' * 1500}7e1501": 7,
    }
    expected = numbers | limits | dict.fromkeys(invalid + too_large, 0)
    check(spark, coercion.to_count, ["string"], expected)


def test_date_parsing_uses_first_format_that_yields_a_valid_date(spark):
    formats = [
        "d-M-yyyy",
        "M-d-yyyy",
        "yyyy-MM-dd HH:mm:ss",
        "yyyy.MM.dd",
        "dd/MM/yyyy",
    ]
    august_13 = [
        "13-8-2026",
        "08-13-2026",
        "2026-08-13 23:59:59",
        "2026.08.13",
        "13/08/2026",
    ]
    invalid = [
        "2026-08-13 24:00:00",
        "2026x08x13",
        "2026.8.13",
        "31/02/2026",
        " 13/08/2026",
        None,
    ]
    expected = dict.fromkeys(august_13, date(2026, 8, 13)) | dict.fromkeys(invalid)
    expected["3-8-2026"] = date(2026, 8, 3)
    check(
        spark,
        lambda col: coercion.parse_date_with_formats(col, formats),
        ["string"],
        expected,
    )


def test_to_date_uses_only_the_given_day_month_order(spark):
    expected = {
        ("3-8-2026", True): date(2026, 8, 3),
        ("3-8-2026", False): date(2026, 3, 8),
        ("13-01-2026", False): None,
        ("2026-8-03", True): date(2026, 8, 3),
        ("29-02-2024", True): date(2024, 2, 29),
    }
    invalid = [
        "29-02-2026",
        "31-06-2026",
        "03/08/2026",
        " 03-08-2026",
        "03-08-2026\n",
        "03-08-26",
    ]
    expected |= {
        (value, True): None
        for value in [*invalid, "2026", "2026-08-03 10:00", "", None]
    }
    check(spark, coercion.to_date, ["string", "boolean"], expected)


def test_trimming_handles_unicode_whitespace(spark):
    expected = {
        "a b": "a b",
        "\t\u00a0a\nb\u3000 ": "a\nb",
        "é ": "é",
        "~x~": "~x~",
        "a\x85": "a",
    }
    expected |= {"\u200ba": "\u200ba", " ": "", "": "", None: None}
    check(spark, text.trimmed, ["string"], expected)
    check(
        spark,
        text.is_blank,
        ["string"],
        {"": True, "\u00a0\t": True, " é": False, None: None},
    )


def test_numbers_are_formatted_without_exponent_or_trailing_zeros(spark):
    expected = {
        100.0: "100",
        97.5: "97.5",
        0.0: "0",
        1e-5: "0.00001",
        -1.25e-4: "-0.000125",
    }
    expected |= {1e10: "10000000000", 12345678.5: "12345678.5", None: None}
    check(spark, text.plain_number, ["double"], expected)


def test_source_name_extracts_table_or_file_name(spark):
    expected = {"table://a.b.c": "c", "store://x.y/z.csv": "z.csv", "plain": "plain"}
    check(spark, text.source_name, ["string"], expected)


def test_percentage_rounds_half_up(spark):
    def exact_percentage(part: int, total: int) -> float:
        return float(
            (Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    ratios = [(201, 20_000), (1, 32), (2, 3), (5, 5), (0, 7), (10**14 - 1, 10**14)]
    expected = {ratio: exact_percentage(*ratio) for ratio in ratios} | {(0, 0): 0.0}
    check(spark, scores.percentage, ["bigint", "bigint"], expected)


def test_score_bands_include_their_lower_bound(spark):
    expected = {
        85.0: "Excellent",
        84.99: "Moderate",
        65.0: "Moderate",
        64.99: "Needs Attention",
    }
    check(spark, scores.score_band, ["double"], expected)


def test_business_days_skip_weekends_from_any_start_day(spark):
    def naive_add_business_days(start: datetime, days: int) -> datetime:
        following_days = (start + timedelta(days=n) for n in range(1, 30))
        return [day for day in following_days if day.weekday() < 5][days - 1]

    cases = [
        (at(24 * day + 23.5), days) for day in range(7) for days in (1, 3, 5, 7, 14)
    ]
    expected = {case: naive_add_business_days(*case) for case in cases}
    check(spark, clock.add_business_days, ["timestamp", "int"], expected)


def test_unknown_severities_use_defaults(spark):
    def format_policy(col: Column) -> Column:
        lookups = (
            severity.severity_rank,
            severity.severity_bucket,
            severity.fix_percent,
        )
        return F.concat_ws(
            "/", *(lookup(col) for lookup in lookups), severity.sla_label(col)
        )

    expected = {
        "Critical": "1/critical/75/24 hours",
        "Low": "4/info/95/14 business days",
    }
    expected |= dict.fromkeys(["critical", None], "4/info/90/7 business days")
    check(spark, format_policy, ["string"], expected)


def test_cast_to_strings_formats_values_and_preserves_nulls(spark):
    typed_df = spark.sql(
        "SELECT TIMESTAMP '2026-08-03 10:00:00.5Z' AS `a.b`, TIMESTAMP_NTZ '2026-08-03 10:00:00', "
        "CAST(NULL AS timestamp), 7L, ' N/A', X'FF00', array(1, NULL)"
    )
    timestamps = ("2026-08-03 10:00:00.500000", "2026-08-03 10:00:00", None)
    assert values(cast_to_strings(typed_df)) == [
        (*timestamps, "7", " N/A", "FF00", "[1,null]")
    ]
