import datetime as dt
import random
from decimal import Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from millbook.functions import aggregates, dates, numbers, text
from tests.support import collect_rows, settings


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("places", [0, 2])
def test_rounded_ratio_matches_exact_fractions(spark, places):
    rng = random.Random(places)
    pairs = [
        (Decimal(rng.randint(-2000, 2000)) / 200, Decimal(rng.randint(-8, 8)) / 2)
        for _ in range(400)
    ]
    pairs += [
        (Decimal("4999999999.9999"), Decimal(10**10)),
        (Decimal("1.005"), Decimal(1)),
    ]

    def compute_expected(dividend, divisor):
        if divisor == 0:
            return None
        exact = Fraction(dividend) / Fraction(divisor) * 10**places
        return Decimal(int(exact + Fraction(1 if exact > 0 else -1, 2))).scaleb(-places)

    actual = evaluate(
        spark,
        "a decimal(28,4), b decimal(28,4)",
        pairs,
        numbers.rounded_ratio("a", "b", places),
    )
    assert actual == [compute_expected(*pair) for pair in pairs]


def test_exact_product_preserves_eight_decimal_places(spark):
    pairs = [
        ("0.0001", "0.0001"),
        ("-2.0003", "1.0007"),
        ("99999999999999999999.9999", "-123456.7891"),
    ]
    pairs = [tuple(map(Decimal, pair)) for pair in pairs]
    with localcontext() as context:
        context.prec = 50
        expected = [left * right for left, right in pairs]
    assert (
        evaluate(
            spark,
            "a decimal(28,4), b decimal(28,4)",
            pairs,
            numbers.exact_product("a", "b"),
        )
        == expected
    )


def test_parse_number_returns_zero_for_malformed_or_non_finite_input(spark):
    valid = {" 0.25 ": 0.25, ".5": 0.5, "2.": 2.0, "-1e-2": -0.01, "+3": 3.0}
    invalid = [
        None,
        "",
        "n/a",
        "0,005",
        "0.01 m3",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1\n",
    ]
    actual = evaluate(
        spark,
        "t string",
        [(value,) for value in [*valid, *invalid]],
        numbers.parse_number("t"),
    )
    assert actual == [*valid.values(), *[0.0] * len(invalid)]


def test_rounded_product_rounds_half_away_from_zero(spark):
    cases = [
        ("100", "0.145", 15),
        ("-100", "0.145", -15),
        ("1", "0.4999999999", 0),
        ("3", " 5e-1", 2),
        ("9", "x", 0),
    ]
    rows = [(Decimal(quantity), volume) for quantity, volume, _ in cases]
    assert evaluate(
        spark, "q decimal(28,4), v string", rows, numbers.rounded_product("q", "v")
    ) == [c[2] for c in cases]


def test_ratio_avoids_negative_zero_and_returns_null_for_zero_divisor(spark):
    ratios = evaluate(spark, "a int, b int", [(0, -3), (1, 0)], numbers.ratio("a", "b"))
    assert list(map(str, ratios)) == ["0.0", "None"]


def test_add_months_clamps_to_month_end():
    assert dates.add_months(dt.date(2024, 2, 29), -12) == dt.date(2023, 2, 28)
    assert dates.add_months(dt.date(2025, 1, 31), -2) == dt.date(2024, 11, 30)
    assert dates.first_of_month(dt.date(2025, 12, 31), 1) == dt.date(2026, 1, 1)


def test_elapsed_time_ignores_daylight_saving_and_truncates_toward_zero(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        timestamps_df = spark.sql(
            "SELECT TIMESTAMP_NTZ '2025-03-30 00:50:00' a, TIMESTAMP_NTZ '2025-03-30 02:20:00.5' b"
        )
        actual = timestamps_df.select(
            dates.elapsed("HOUR", "a", "b"),
            dates.elapsed("HOUR", "b", "a"),
            dates.elapsed("MINUTE", "a", "b"),
            dates.elapsed("DAY", "b", "a"),
            dates.elapsed_hours("a", "b"),
            dates.time_of_day("b"),
        ).first()
    assert tuple(actual) == (1, -1, 90, 0, pytest.approx(5400.5 / 3600), "02:20:00")


def test_format_list_sorts_by_value_and_split_list_preserves_whitespace(spark):
    assert evaluate(
        spark, "a array<int>", [([10, 9],), ([],)], text.format_list("a")
    ) == ["9, 10", ""]
    assert evaluate(
        spark, "t string", [(",A,, B",), (None,)], text.split_list("t")
    ) == [["A", " B"], []]


def test_first_by_and_last_by_rank_null_keys_last_and_preserve_null_values(spark):
    df = spark.createDataFrame(
        [(None, "undated"), (1, "first"), (2, "second"), (3, None)],
        "at int, name string",
    )
    result_df = df.agg(
        aggregates.first_by("name", "at").alias("first"),
        aggregates.last_by("name", "at").alias("last"),
        aggregates.last_by("name", "at", where=col("at") < 3).alias("last_before"),
        aggregates.first_by("name", "at", where=col("at") > 3).alias("none"),
    )
    assert collect_rows(result_df) == [("first", None, "second", None)]


def test_rounded_product_avoids_double_rounding_at_any_precision(spark):
    cases = [
        (100, "0.14499999999999999", 14),
        (-100, "0.145" + "0" * 60 + "1", -15),
        (3, "0.1" + "6" * 80, 0),
        (3, "0.1" + "6" * 80 + "7", 1),
        ("0.0001", "-5e21", -5 * 10**17),
        (10**20, "4.9999e-21", 0),
        (10**20, ".5E-20", 1),
        (7, "1e-300", 0),
        (0, "1e300", 0),
        (7, "0e99999999999", 0),
    ]
    rows = [(Decimal(quantity), volume) for quantity, volume, _ in cases]
    assert evaluate(
        spark, "q decimal(28,4), v string", rows, numbers.rounded_product("q", "v")
    ) == [c[2] for c in cases]
