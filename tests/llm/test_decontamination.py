"""The benchmark items and their corrupted excerpts in these tests are synthetic."""

from random import Random

import numpy as np
import pytest

from rollbook.llm import decontamination, line_dedup, qgram_filter
from rollbook.llm.arrays import code_points
from rollbook.llm.decontamination import drop_contaminated, find_leaks
from rollbook.llm.qgram_filter import PassageIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_sentence,
)
from tests.support import table


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between a passage and any substring of a text, using the full DP matrix."""
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (passage_char != text_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def corrupt_text(random, text, edits):
    for _ in range(edits):
        position = random.choice(
            [0, len(text) - 1, random.randrange(len(text)), random.randrange(len(text))]
        )
        removed, added = random.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position] + random.choice("abcd") * added + text[position + removed :]
        )
    return text


@pytest.mark.parametrize("seed", range(12))
def test_qgram_filter_finds_exactly_the_matches_within_edit_budget(monkeypatch, seed):
    monkeypatch.setattr(qgram_filter, "_CHARACTERS_AT_ONCE", 200)
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", 300)
    monkeypatch.setattr(qgram_filter, "_BANDS_AT_ONCE", 5)
    random = Random(seed)
    passages = [
        "ab" * 15,
        *(
            "".join(random.choices("abcd", k=random.randrange(12, 41)))
            for _ in range(14)
        ),
    ]
    corrupted = (
        corrupt_text(random, passage, len(passage) // 8 + random.randrange(3))
        for passage in passages
    )
    text = "c".join(corrupted)

    index = PassageIndex(
        [code_points(passage) for passage in passages], error_rate=1 / 8, q=5
    )
    passage_ids, _, edits = np.concatenate(
        list(index.search(code_points(text))), axis=1
    )
    distances = enumerate(
        substring_edit_distance(passage, text) for passage in passages
    )
    expected = {
        i: distance for i, distance in distances if distance <= len(passages[i]) // 8
    }
    assert {i: edits[passage_ids == i].min() for i in passage_ids.tolist()} == expected


@pytest.mark.parametrize("seed", range(6))
def test_sliding_window_search_matches_brute_force(monkeypatch, seed):
    monkeypatch.setattr(qgram_filter, "_CHARACTERS_AT_ONCE", 70)
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", 300)
    monkeypatch.setattr(qgram_filter, "_BANDS_AT_ONCE", 50)
    random = Random(seed)
    items = [
        "ab" * 15,
        *("".join(random.choices("abcd", k=length)) for length in (12, 20, 50, 90)),
    ]
    text = "c".join(
        corrupt_text(random, item[random.randrange(5) :], len(item) // 7)
        for item in items
    )

    index = PassageIndex(
        [code_points(item) for item in items], error_rate=1 / 8, q=5, windows=(16, 24)
    )
    passage_ids, _, edits = np.concatenate(
        list(index.search(code_points(text))), axis=1
    )
    actual = {
        (index.items[i], index.places[i], index.lengths[i]): edits[
            passage_ids == i
        ].min()
        for i in passage_ids
    }
    distances = {
        (item_id, offset, length): substring_edit_distance(
            item[offset : offset + length], text
        )
        for item_id, item in enumerate(items)
        for length in (min(16, len(item)), min(24, len(item)))
        for offset in range(len(item) - length + 1)
    }
    assert actual == {
        passage: distance
        for passage, distance in distances.items()
        if distance <= passage[2] // 8
    }


def test_rejects_edit_budget_too_large_for_qgram_lemma():
    with pytest.raises(ValueError, match="lower q"):
        PassageIndex([code_points("x" * 40)], error_rate=0.1, q=11)


LONG = generate_sentence(1, 40)
SHORT = generate_sentence(2, 7)
BENCHMARK_ITEMS = [
    (1, LONG),
    (1, LONG),
    (2, f'"{SHORT}?"'),
    (None, generate_sentence(3, 20)),
    (4, "repeated"),
    (5, None),
    (6, ""),
]
CLEAN_DOCS = [
    *EDGE_CASE_ROWS,
    (10, LONG[:45]),
    (11, SHORT[:30]),
    (12, SHORT[30:]),
    (13, corrupt_text(Random(1), LONG, 150)),
]
CONTAMINATED_DOCS = [
    (1, f"…😀 {LONG}!"),
    (1, f"…😀 {LONG}!"),
    (2, LONG.upper().replace(" ", ",\n  ")),
    (3, "".join("x" if i % 17 == 3 else character for i, character in enumerate(LONG))),
    (4, f"{generate_sentence(4, 400_000)} {LONG[31:130]}"),
    (5, LONG[:60]),
    (None, f"{SHORT} and {generate_sentence(3, 20)}"),
]


@pytest.fixture(params=[2**20, 300], ids=["one block", "several blocks"])
def benchmark(request, spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", request.param)
    return table(spark, BENCHMARK_ITEMS, "item_id bigint, text string").selectExpr(
        "*", "0 AS block", "0 AS doc_id"
    )


def test_detects_reformatted_edited_and_partial_leaks(spark, benchmark):
    leaks = find_leaks(
        documents(spark, CLEAN_DOCS + CONTAMINATED_DOCS)
        .coalesce(1)
        .sortWithinPartitions("doc_id"),
        benchmark,
    ).collect()
    assert sort_rows(
        (leak.doc_id, leak.item_id, leak.coverage == 1, leak.edits > 0)
        for leak in leaks
    ) == [
        (None, None, True, False),
        (None, 2, True, False),
        (1, 1, True, False),
        (2, 1, True, False),
        (3, 1, True, True),
        (4, 1, False, False),
        (5, 1, False, False),
    ]
    assert [(leak.start, leak.end) for leak in leaks if leak.doc_id == 1] == [
        (3, 3 + len(LONG))
    ]


def test_drops_only_contaminated_documents(spark, benchmark):
    docs = documents(spark, CLEAN_DOCS + CONTAMINATED_DOCS)
    decontaminated = drop_contaminated(docs, benchmark)
    assert sort_rows(decontaminated.select("doc_id", "text").collect()) == sort_rows(
        CLEAN_DOCS
    )
    assert_columns_preserved(decontaminated, docs)


def collect_leaks(spark, items, texts):
    """Return the leak found in each contaminated text, keyed by text index."""
    benchmark = table(spark, list(enumerate(items)), "item_id bigint, text string")
    return {
        leak.doc_id: leak
        for leak in find_leaks(
            documents(spark, list(enumerate(texts))), benchmark
        ).collect()
    }


def test_detects_excerpts_at_every_offset(spark):
    short_words = [f"{letter}{digit}" for letter in "abc" for digit in range(10)]
    excerpts = [
        LONG[i : i + length]
        for length in (50, 80)
        for i in range(len(LONG) - length + 1)
    ]
    excerpts += [
        " ".join(short_words[i : i + 13]) for i in range(len(short_words) - 12)
    ]
    clean = [
        *(LONG[i : i + 40] for i in range(len(LONG))),
        *(generate_sentence(seed, 200) for seed in range(100, 200)),
    ]
    leaks = collect_leaks(
        spark,
        [LONG, " ".join(short_words)],
        [f"xxxxxxx {text} xxxxxxx" for text in excerpts + clean],
    )
    assert set(leaks) == set(range(len(excerpts)))


def test_detects_leak_with_word_of_any_length_replaced_inserted_or_deleted(spark):
    texts = [
        " ".join([*words[:i], *replacement, *words[i + 1 :]])
        for words in (SHORT.split(), LONG.split()[7:17])
        for i in range(len(words))
        for replacement in (["x" * 25], [words[i], "x" * 25], [])
    ]
    assert set(collect_leaks(spark, [LONG, SHORT], texts)) == set(range(len(texts)))


def test_span_and_coverage_match_excerpt_boundaries(spark):
    excerpt = " ".join(LONG.split()[10:26])
    filler = " ".join(["x" * 9] * 4)
    leak = collect_leaks(spark, [LONG], [f"{filler} {excerpt} {filler}"])[0]
    assert (leak.start, leak.end) == pytest.approx(
        (len(filler) + 1, len(filler) + 1 + len(excerpt)), abs=1
    )
    assert round(leak.coverage * len(LONG)) == pytest.approx(len(excerpt), abs=2)


def test_detects_partial_leak_after_line_deduplication(spark, benchmark):
    shared_prefix = " ".join(LONG.split()[:33])
    suffix = " ".join(LONG.split()[33:])
    docs = documents(
        spark,
        [
            (1, f"{generate_sentence(5, 30)}\n{shared_prefix}\n{suffix}"),
            (2, f"other\n{shared_prefix}"),
            (3, shared_prefix),
        ],
    )
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    assert [
        row.doc_id for row in drop_contaminated(deduplicated, benchmark).collect()
    ] == [2]


@pytest.mark.parametrize(
    "others", [[], [LONG]], ids=["only short items", "beside a long one"]
)
def test_short_item_requires_full_match_on_word_boundaries(spark, others):
    items = [
        "Who wrote the play about an owl?",
        "Name the red moon",
        "none of these",
        *others,
    ]
    contaminated = ["Quiz: WHO wrote the play,\nabout an owl", "name the red moon"]
    clean = [
        "who wrote the play about an elk",
        "rename the red moon",
        "name the red moons",
        "none of these",
    ]
    leaks = collect_leaks(
        spark, items, [*contaminated, *clean, *["name the", "red moon"] * 6]
    )
    assert sort_rows(
        (doc_id, leak.item_id, leak.start, leak.end, leak.coverage)
        for doc_id, leak in leaks.items()
    ) == [
        (0, 0, 6, len(contaminated[0]), 1),
        (1, 1, 0, len(contaminated[1]), 1),
    ]


def test_empty_benchmark_drops_no_documents(spark):
    empty_benchmark = table(spark, [], "item_id bigint, text string")
    assert drop_contaminated(
        documents(spark, CLEAN_DOCS), empty_benchmark
    ).count() == len(CLEAN_DOCS)
