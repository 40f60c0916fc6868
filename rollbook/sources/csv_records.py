"""Parse CSV text into numbered records, using each file's own header.

Spark's CSV source applies one schema by position to all files, does not expose record numbers, and
cannot split a file across tasks in multiline mode. Ingesting exports requires working around all three,
so they are read as text and split with regular expressions. Files of any size go through the same two passes:
`compute_file_splits` counts the records in each block of a file, and `parse_file_splits` parses them.

Records end in LF or CRLF. A cell that starts with a double quote may contain commas, line breaks and
doubled quotes; a quote anywhere else is a literal character. Blank lines are skipped, as is
the rest of a file after an unclosed quote.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.hashing import fingerprint
from rollbook.functions.text import sql_literal, strip_sql

# Cell values that are parsed as null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All quantifiers are possessive, so matching takes linear time and constant stack space for any cell length.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_START = rf'(?:"{_INSIDE_QUOTES}"?+)?+'
_CELL = rf"{_QUOTED_START}(?:[^,\r\n]++|\r(?!\n|\z))*+"
_BLANK = r"[ \t]*+\r?+"
_RECORD = rf"(?:{_BLANK}\n)*+(?!{_BLANK}\z)({_CELL}(?:,{_CELL})*+)\r?+(?:\n|\z)"
_ENDS_INSIDE_QUOTES = rf'(?:{_BLANK}\n)*+(?:{_CELL},)*+"{_INSIDE_QUOTES}\z'


def _records_sql(text: str) -> str:
    record_pattern = sql_literal(rf"\G{_RECORD}")
    return f"regexp_extract_all({text}, {record_pattern})"


def _cells_sql(record: str) -> str:
    quoted_pattern = sql_literal(rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)')
    unquote_sql = f"""replace(regexp_extract(cell, {quoted_pattern}, 1), '""', '"') || regexp_extract(cell, {quoted_pattern}, 2)"""
    return f"""
        if(contains({record}, '"'),
           transform(regexp_extract_all(',' || {record}, {sql_literal(f",({_QUOTED_START}[^,]*+)")}),
                     cell -> if(startswith(cell, '"'), {unquote_sql}, cell)),
           split({record}, ','))
    """


def parse_header_names(record: str) -> Column:
    """Parse the header ``record`` into trimmed, lowercase column names."""
    return F.expr(
        f"transform({_cells_sql(record)}, name -> lower({strip_sql('name')}))"
    )


def extract_header_record(text: str) -> Column:
    """Extract the header record from a file's ``text``, skipping any BOM. Returns null if the file has no records."""
    header_pattern = sql_literal(rf"\A\x{{FEFF}}?+(?!{_ENDS_INSIDE_QUOTES}){_RECORD}")
    return F.expr(f"nullif(regexp_extract({text}, {header_pattern}), '')")


def _summarize_blocks(blocks: DataFrame) -> DataFrame:
    """Summarize each block for both possible initial states: ``outside`` and ``inside`` a quoted cell.

    A summary has the number of full or partial ``records``, the length of the first (``first_length``), and an
    ``ends_quoted`` flag. Latin-1 decodes each byte to one character, so lengths are in bytes.
    """
    first_record_pattern = sql_literal(rf"\A{_RECORD}")
    unclosed_quote_pattern = sql_literal(rf"\A{_ENDS_INSIDE_QUOTES}")

    def summary_sql(text: str) -> str:
        return f"""transform(array({_records_sql(text)}), found -> named_struct(
            'records', size(found),
            'first_length', length(regexp_extract({text}, {first_record_pattern}, 0)),
            'ends_quoted', coalesce(try_element_at(found, -1) RLIKE {unclosed_quote_pattern}, false)))[0]"""

    return blocks.withColumn("text", F.decode("content", "ISO-8859-1")).selectExpr(
        "* EXCEPT (content, text)",
        f"{summary_sql('text')} AS outside",
        f"if(block > 0, {summary_sql('chr(34) || text')}, NULL) AS inside",
    )


def _propagate_quote_state(summaries: DataFrame) -> DataFrame:
    """Determine which summary applies to each block and the offset of its first new record.

    Each block preserves, toggles or resets the quote state. A block's initial state is therefore
    the state after the last reset, inverted once for each toggle since.
    """
    preceding_window = "OVER (PARTITION BY path ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    resets_state = "inside IS NULL OR inside.ends_quoted = outside.ends_quoted"
    return (
        summaries.selectExpr(
            "*",
            f"count_if(outside.ends_quoted AND NOT inside.ends_quoted) {preceding_window} AS flips",
        )
        .selectExpr(
            "*",
            f"last(if({resets_state}, int(outside.ends_quoted) + flips, NULL), true) {preceding_window} AS reset",
        )
        .selectExpr("*", "(reset + flips) % 2 <=> 1 AS begins_quoted")
        .selectExpr(
            "source_file",
            "path",
            "size",
            "block",
            "start + if(begins_quoted, inside.first_length - 1, 0) AS start",
            "if(begins_quoted, inside.records - 1, outside.records) AS begun",
            "if(begins_quoted, inside, outside).ends_quoted AS ends_quoted",
            "outside.first_length",
        )
    )


def compute_file_splits(blocks: DataFrame) -> DataFrame:
    """Compute file splits aligned to record boundaries. Only one small row per block is shuffled.

    ``blocks`` has ``source_file``, ``path``, the file ``size``, the ``block`` index, and the ``start`` offset
    and ``content`` of the block's complete lines. Each split keeps the first four columns and covers the byte
    range [``start``, ``stop``). ``records`` is its record count, ``records_before`` counts the file's earlier
    records, and ``header_stop`` is the header's end offset. Block 0 of every file produces a split even if it
    has no records, so that ``file_records`` and ``is_unclosed`` are always reported.
    """
    window_spec = "PARTITION BY path ORDER BY block"
    file_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    header_stop = "if(before = 0 AND begun > 0 AND complete > 0, if(begun = 1, stop, start + first_length), 0)"
    return (
        _propagate_quote_state(_summarize_blocks(blocks))
        .selectExpr(
            "*",
            f"sum(begun) OVER ({window_spec}) - begun AS before",
            f"coalesce(lead(if(begun > 0, start, NULL)) IGNORE NULLS OVER ({window_spec}), size) AS stop",
            f"last(ends_quoted) {file_window} AS is_unclosed",
            f"sum(begun) {file_window} - int(last(ends_quoted) {file_window}) AS complete",
        )
        .selectExpr("*", f"max({header_stop}) {file_window} AS header_stop")
        .selectExpr(
            "source_file",
            "path",
            "size",
            "block",
            "header_stop",
            "greatest(start, header_stop) AS start",
            # No complete record extends past the block where an unclosed record starts, so skip later blocks.
            f"if(before + begun > complete, coalesce(lead(start) OVER ({window_spec}), size), stop) AS stop",
            "greatest(least(before + begun, complete) - greatest(before, 1), 0) AS records",
            "greatest(before - 1, 0) AS records_before",
            "greatest(complete - 1, 0) AS file_records",
            "is_unclosed",
        )
        .filter("block = 0 OR records > 0")
    )


def parse_file_splits(
    splits: DataFrame, columns: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse splits from `compute_file_splits` without a shuffle. Each must have its ``text``, header included.

    Returns ``source_file``, a 1-based ``row_no``, ``passthrough_columns``, ``row_hash``, and ``columns`` as strings.
    Columns are matched by name: duplicate names resolve to the first occurrence, and missing columns are null.
    The hash covers every named column in the file, including those not requested.
    """
    requested_names = f"array({', '.join(map(sql_literal, columns))})"
    name_to_index = "name -> CAST(array_position(names, name) AS INT) - 1"
    null_tokens = ", ".join(map(sql_literal, NULL_TOKENS))
    records = (
        splits.withColumn("found", F.expr(_records_sql("text")))
        .withColumn("names", parse_header_names("get(found, 0)"))
        .selectExpr("*", "sort_array(array_distinct(names)) AS sorted_names")
        .selectExpr(
            "*",
            "to_json(sorted_names) AS layout",
            f"transform(sorted_names, {name_to_index}) AS hashed_at",
            f"transform({requested_names}, {name_to_index}) AS wanted_at",
        )
        .selectExpr(
            "* EXCEPT (found)",
            "posexplode(slice(found, 2, int(records))) AS (place, record)",
        )
        .withColumn(
            "cells",
            F.expr(
                f"transform({_cells_sql('record')}, text -> if(text IN ({null_tokens}), NULL, text))"
            ),
        )
    )
    return records.select(
        "source_file",
        F.expr("records_before + place + 1 AS row_no"),
        *passthrough_columns,
        fingerprint("layout", "transform(hashed_at, place -> get(cells, place))").alias(
            "row_hash"
        ),
        *(
            F.expr(f"get(cells, wanted_at[{index}]) AS {name}")
            for index, name in enumerate(columns)
        ),
    )
