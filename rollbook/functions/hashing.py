"""Row fingerprints and deterministic random numbers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import sql_literal


def fingerprint(names_json: str, values: str) -> Column:
    """Return the MD5 hex digest of ``names_json``, a JSON array of column names, and their string ``values``.

    JSON encoding distinguishes null, the empty string and "null", and keeps value boundaries unambiguous.
    """
    return F.expr(f"md5(concat({names_json}, to_json({values})))")


def row_fingerprint(columns: Iterable[str]) -> Column:
    """Return the `fingerprint` of the given columns cast to strings, independent of column order."""
    names = sorted(columns)
    names_json = f"to_json(array({', '.join(map(sql_literal, names))}))"
    return fingerprint(
        names_json, f"array({', '.join(f'CAST({name} AS STRING)' for name in names)})"
    )


def draw(salt: str, seed: int, *keys: str) -> Column:
    """Return a uniform pseudorandom number in [0, 1) determined only by the arguments.

    Unlike ``rand``, it is stable across retries and repartitioning. Different salts give independent values.
    """
    hash_sql = f"xxhash64({sql_literal(salt)}, {seed}L, {', '.join(keys)})"
    return F.expr(f"shiftrightunsigned({hash_sql}, 11) / {2**53}D")
