import math
import re
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.functions.dates import period_conditions, utc, utc_day
from rollbook.functions.hashing import draw, row_fingerprint
from rollbook.functions.numbers import (
    ratio_half_even,
    parse_double,
    rounded_percent,
    rounded_ratio,
    parse_integer,
)
from rollbook.functions.text import WHITE_SPACE, map_literal_values, strip
from tests.support import table, collect_tuples


def evaluate(spark, texts, *expressions):
    return collect_tuples(
        table(spark, [(text,) for text in texts], "text string").select(*expressions)
    )


def as_decimal(text):
    is_number = text is not None and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    )
    return Decimal(text.strip()) if is_number else None


def expected_numbers(text):
    number = as_decimal(text)
    if number is None:
        return None, None, None
    truncated = [
        int(number) if -(2**bits) - 1 < number < 2**bits else None for bits in (63, 31)
    ]
    return *truncated, float(number) if math.isfinite(float(number)) else None


def assert_numbers_parsed(spark, texts):
    parsed = evaluate(
        spark,
        texts,
        parse_integer("text"),
        parse_integer("text", "int"),
        parse_double("text"),
    )
    assert dict(zip(texts, parsed)) == {text: expected_numbers(text) for text in texts}


def test_strip_removes_exactly_unicode_whitespace(spark):
    texts = [f"{pad}a{pad}é{pad}" for pad in WHITE_SPACE] + [
        f"a{pad}" for pad in WHITE_SPACE
    ]
    texts += ["", " ", "~ ", "é", "\N{ZERO WIDTH SPACE}a", "\x00a\x7f", "à"]
    assert evaluate(spark, [*texts, None], strip("text")) == [
        *((text.strip(),) for text in texts),
        (None,),
    ]


def test_number_parsing_handles_syntax_edge_cases_and_type_boundaries(spark):
    boundaries = [
        str(sign * 2**bits + offset)
        for sign in (1, -1)
        for bits in (31, 53, 63)
        for offset in (-1, 0, 1)
    ]
    assert_numbers_parsed(
        spark,
        [
            None,
            "",
            "12",
            "12.0",
            "-0.9",
            "+7",
            "000012",
            "1.2E+02",
            "5.",
            ".5",
            " 7\N{EM SPACE}",
            "7\n",
            "0.29e2",
        ]
        + ["1e30", "1e400", "1e-400", "0e999999999", "1e-999999999"]
        + ["1" * 400, "0" * 400 + "7", "1" + "0" * 50 + "e-50"]
        + ["inf", "NaN", "1d", "1f", "0x10", "1,204", "1_000", "१२"]
        + ["7\x00", "\x017", "5 .0", "4.0.0", ".", "e5", "--1"]
        + [
            "12." + "9" * 19,
            "-0." + "9" * 20,
            "1.2" + "9" * 40 + "e1",
            "9" * 30 + "e-30",
            f"{2**63 - 1}." + "9" * 25,
        ]
        + boundaries
        + [f"{boundary}.5" for boundary in boundaries],
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0159.+-eE \t", max_size=7), min_size=100, max_size=200))
def test_number_parsing_matches_python_decimal(spark, texts):
    assert_numbers_parsed(spark, texts)


def test_ratios_round_exactly_including_ties(spark):
    rng = Random(3)
    ties = [
        ((2 * rng.randrange(-(10**5), 10**5) + 1) * scale, 20_000 * scale)
        for scale in [1, 7, 10**9] * 150
    ]
    pairs = (
        ties
        + [(num + offset, denom) for num, denom in ties for offset in (-1, 1)]
        + [(1, 32), (0, 5), (2**62, 3)]
    )

    def round_scaled_half_up(num, denom):
        return math.floor(abs(Fraction(num, denom)) * 10**4 + Fraction(1, 2)) * (
            -1 if num < 0 else 1
        )

    rounded_df = table(spark, pairs, "a bigint, b bigint").select(
        rounded_ratio("a", "b"), rounded_percent("a", "b"), ratio_half_even("a", "b")
    )
    assert collect_tuples(rounded_df) == [
        (
            round_scaled_half_up(*pair) / 10**4,
            round_scaled_half_up(*pair) / 100,
            float(round(Fraction(*pair), 4)),
        )
        for pair in pairs
    ]


def test_ratios_are_null_for_zero_denominator(spark):
    ratios_df = spark.range(1).select(
        rounded_ratio("1", "id"), rounded_percent("1", "id"), ratio_half_even("1", "id")
    )
    assert collect_tuples(ratios_df) == [(None, None, None)]


def test_distinct_rows_have_distinct_fingerprints(spark):
    values = [
        None,
        "",
        "null",
        "a",
        "A",
        "a ",
        '","',
        "12",
        "12.0",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    df = table(
        spark,
        [(left, right) for left in values for right in values],
        "x string, y string",
    )
    hashes = collect_tuples(
        df.select(row_fingerprint(["x", "y"]), row_fingerprint(["y", "x"]))
    )
    assert len(set(hashes)) == len(values) ** 2
    assert all(
        first == second and re.fullmatch("[0-9a-f]{32}", first)
        for first, second in hashes
    )


def test_draws_are_uniform_and_independent(spark):
    draws_df = spark.range(40_000).withColumns(
        {"x": draw("x", 1, "id"), "y": draw("y", 1, "id")}
    )
    minimum, maximum, mean, correlation = draws_df.selectExpr(
        "min(x)", "max(x)", "avg(x)", "corr(x, y)"
    ).first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert abs(mean - 0.5) < 0.01 and abs(correlation) < 0.02


def test_map_literal_values_handles_keys_with_quotes_and_backslashes(spark):
    assert evaluate(
        spark, ["it's", "a\\b", "x"], map_literal_values("text", {"it's": 1, "a\\b": 2})
    ) == [(1,), (2,), (None,)]


def test_day_and_period_boundaries_use_utc(spark):
    microsecond = timedelta(microseconds=1)
    timestamps_df = table(
        spark,
        [(utc(1970) - microsecond,), (utc(2020) - microsecond,), (utc(2020),)],
        "at timestamp",
    )
    assert collect_tuples(
        timestamps_df.select(
            utc_day("at"), *period_conditions("at", utc(2000), utc(2020))
        )
    ) == [
        (date(1969, 12, 31), True, False, False),
        (date(2019, 12, 31), False, True, False),
        (date(2020, 1, 1), False, False, True),
    ]
