"""String trimming and lookups against literal values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; U+3000 is the highest. The zero-width space is not whitespace.
WHITE_SPACE = "".join(
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
)


def sql_literal(value: str | int) -> str:
    """Format ``value`` as a Spark SQL literal."""
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_sql(text: str) -> str:
    """Return the SQL for `strip`, for use inside a larger expression."""
    # Trimming by a character list costs ten times as much as checking two bytes, and few values need it.
    last_byte = f"substring(CAST({text} AS BINARY), -1)"
    can_skip_trim = f"{text} >= '!' AND {text} < '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return f"if({can_skip_trim}, {text}, btrim({text}, {sql_literal(WHITE_SPACE)}))"


def strip(text: str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.expr(strip_sql(text))


def is_one_of(column: str, values: Iterable[str | int]) -> Column:
    """Return whether ``column`` exactly matches one of ``values``."""
    return F.expr(f"{column} IN ({', '.join(map(sql_literal, values))})")


def map_literal_values(column: str, mapping: Mapping[str, str | int]) -> Column:
    """Look up ``column`` in a small, static ``mapping``. Return null for unmapped values."""
    cases = " ".join(
        f"WHEN {sql_literal(key)} THEN {sql_literal(value)}"
        for key, value in mapping.items()
    )
    return F.expr(f"CASE {column} {cases} END")
