from collections import defaultdict
from random import Random

import pytest

from rollbook.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
)
from tests.support import collect_tuples

BANNER = "Subscribe to our newsletter"


def brute_force(rows, min_documents):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc in rows:
        for line in (doc[1] or "").split("\n"):
            docs_by_line[normalize_line(line)].add(doc)
    duplicate_lines = (
        key
        for key, docs in docs_by_line.items()
        if len(key) >= 20 and len(docs) >= min_documents
    )
    canonical_docs = {key: sort_rows(docs_by_line[key])[-1] for key in duplicate_lines}
    for doc in rows:
        lines = (doc[1] or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_docs.get(normalize_line(line), doc) == doc
        ]
        yield doc[0], "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("min_documents", [2, 3, 5])
def test_matches_brute_force_when_hashes_span_ranges_and_batches(
    spark, small_batches, min_documents
):
    random = Random(min_documents)
    boundary_lines = [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "😀" * 19,
        "Ab" + "é" * 18,
        "aB" + "é" * 18,
    ]
    banners = [*[BANNER] * 40, f"\x0b {BANNER.upper()}\r", f"\xa0{BANNER}"]
    lines = [
        *boundary_lines,
        *banners,
        *(f"a line with the number {number}" for number in range(90)),
    ]
    rows = [
        (doc_id, "\n".join(random.choices(lines, k=random.randrange(9))))
        for doc_id in range(100)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *rows[-10:],
        (None, BANNER),
        *[(500, f"{BANNER}\n{BANNER}")] * 40,
    ]
    docs = documents(spark, rows)
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents=min_documents), with_counts=True
    )
    actual = deduplicated.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows, min_documents))


def test_bitmaps_are_run_length_encoded(spark):
    long_text = "\n".join(["kept", "kept", *[BANNER] * 100_000, "kept", BANNER])
    docs = documents(spark, [(1, long_text), (2, BANNER), (3, BANNER), (4, "alone")])
    bitmaps = build_keep_bitmaps(docs)
    assert dict(collect_tuples(bitmaps.select("doc_key.doc_id", "flips"))) == {
        1: [2, 100_002, 100_003, 100_004],
        2: [0, 1],
    }
    deduplicated = apply_bitmaps(docs, bitmaps)
    assert collect_tuples(deduplicated, "doc_id", "text") == [
        (1, "kept\nkept\nkept"),
        (2, ""),
        (3, BANNER),
        (4, "alone"),
    ]
    assert_columns_preserved(deduplicated, docs)
