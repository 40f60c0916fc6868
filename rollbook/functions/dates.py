"""UTC date arithmetic that does not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc(year: int, month: int = 1, day: int = 1) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime(year, month, day, tzinfo=UTC)


def utc_day(timestamp_column: str) -> Column:
    """Return the UTC date of ``timestamp_column``."""
    epoch_micros = f"unix_micros({timestamp_column})"
    epoch_days = f"({epoch_micros} - pmod({epoch_micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return F.expr(f"date_from_unix_date(CAST({epoch_days} AS INT))")


def period_conditions(timestamp_column: str, *cutoffs: datetime) -> list[Column]:
    """Return one predicate per ``[start, end)`` interval before, between and after the ascending ``cutoffs``."""
    column = F.col(timestamp_column)
    range_conditions = [
        (column >= start) & (column < end) for start, end in zip(cutoffs, cutoffs[1:])
    ]
    return [column < cutoffs[0], *range_conditions, column >= cutoffs[-1]]
