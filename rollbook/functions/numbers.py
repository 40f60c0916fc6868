"""Numeric parsing for dirty strings and exact rounding for integer ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import sql_literal, strip_sql

# Decimal notation only. Spark's casts also accept "inf", "NaN", "1d" and hexadecimal floats.
_DECIMAL_PATTERN = sql_literal(
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)
_DECIMAL_PARTS_PATTERN = sql_literal(r"([+-]?)([0-9]*+)\.?([0-9]*+)[eE]?(.*)")


def _parse_number(text: str, data_type: str, fallback_sql: str) -> Column:
    """Cast values like ``12`` and ``12.0`` directly; pass other decimal strings to ``fallback_sql`` as ``digits``."""
    integer_sql = f"try_cast(substring_index({text}, '.', 1) AS BIGINT)"
    # The lambda excludes the rare fallback from codegen, keeping the generated code small enough for the JIT.
    return F.expr(f"""
        CASE WHEN {text} = CAST({integer_sql} AS STRING) OR {text} = concat({integer_sql}, '.0')
             THEN try_cast({integer_sql} AS {data_type})
             ELSE transform(array({strip_sql(text)}), digits -> if(digits RLIKE {_DECIMAL_PATTERN}, {fallback_sql}, NULL))[0]
        END
    """)


def parse_integer(text: str, data_type: str = "bigint") -> Column:
    """Parse a decimal string, truncating toward zero. Return null if it is invalid or overflows ``data_type``.

    A sign, a fraction, an exponent and surrounding whitespace are allowed.
    """
    sign, integer_part, fraction, exponent = (
        f"regexp_extract(digits, {_DECIMAL_PARTS_PATTERN}, {group})"
        for group in range(1, 5)
    )
    # Truncate as a string, because casting to any numeric type would round a long fraction first.
    point_position = (
        f"length({integer_part}) + coalesce(try_cast({exponent} AS INT), 0)"
    )
    truncate_sql = f"""
        CASE WHEN abs(CAST(digits AS DOUBLE)) < 1 THEN 0
             WHEN abs(CAST(digits AS DOUBLE)) < 1e19
             THEN try_cast({sign} || '0' || rpad({integer_part} || {fraction}, {point_position}, '0') AS {data_type})
        END
    """
    return _parse_number(text, data_type, truncate_sql)


def parse_double(text: str) -> Column:
    """Parse a decimal string as a double. Return null if it is invalid or overflows."""
    finite_sql = "if(abs(CAST(digits AS DOUBLE)) < CAST('Infinity' AS DOUBLE), CAST(digits AS DOUBLE), NULL)"
    return _parse_number(text, "double", finite_sql)


def _exact_quotient(dividend: str, divisor: str) -> str:
    return f"try_divide(CAST({dividend} AS DECIMAL(19, 0)), CAST({divisor} AS DECIMAL(19, 0)))"


def rounded_ratio(dividend: str, divisor: str, places: int = 4) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the divisor is 0.

    Uses decimal arithmetic because floating-point error can misround ties.
    """
    return F.expr(
        f"CAST(round({_exact_quotient(dividend, divisor)}, {places}) AS DOUBLE)"
    )


def rounded_percent(part: str, total: str, places: int = 2) -> Column:
    """Return ``100 * part / total`` for two integers, rounded like `rounded_ratio`."""
    return F.expr(
        f"CAST(100 * round({_exact_quotient(part, total)}, {places + 2}) AS DOUBLE)"
    )


def ratio_half_even(dividend: str, divisor: str, places: int = 4) -> Column:
    """Divide two integers, rounding half to even. Cheap enough to compute for every row."""
    scale = 10**places
    # For scaled dividends below 2^50, the double quotient is a tie if and only if the exact quotient is.
    limit = 2**50 // scale
    return F.expr(f"""
        CASE WHEN {dividend} >= 0 AND {dividend} < {limit}
             THEN rint(try_divide({dividend} * {scale}D, {divisor})) / {scale}
             ELSE CAST(bround({_exact_quotient(dividend, divisor)}, {places}) AS DOUBLE)
        END
    """)


def percent(part: str, total: str) -> Column:
    """Return ``100 * part / total`` without rounding, or null if ``total`` is 0."""
    return F.expr(f"try_divide(100D * ({part}), {total})")
