"""Tests that compare fuzzy matching of misspelled regions with brute-force results."""

from collections import Counter

from rollbook.quality import queries
from tests import brute_force
from tests.support import collect_tuples


def count_feed_spellings(tables, normalize):
    return Counter(
        normalize(region.strip())
        for (region,) in collect_tuples(tables.raw.select("region"))
        if region and region.strip()
    )


def expected_region_match(regions):
    return len(regions), min(regions) if len(regions) == 1 else None


def test_alias_suggestions_minimize_edit_distance(spark, any_tables):
    region_by_alias = dict(collect_tuples(any_tables.aliases))
    candidates = {
        (text.lower(), region)
        for spelling, region in region_by_alias.items()
        for text in (spelling, region)
    }
    expected = []
    for spelling, row_count in count_feed_spellings(any_tables, str).items():
        if spelling not in region_by_alias:
            distances = [
                (brute_force.edit_distance(spelling.lower(), text, 2), region)
                for text, region in candidates
            ]
            min_distance = min(
                (distance for distance, _ in distances if distance <= 2), default=None
            )
            expected.append(
                (
                    spelling,
                    row_count,
                    min_distance,
                    *expected_region_match(
                        {
                            region
                            for distance, region in distances
                            if distance == min_distance
                        }
                    ),
                )
            )
    assert sorted(
        collect_tuples(queries.suggest_region_aliases(spark, any_tables.folder))
    ) == sorted(expected)


def test_alias_propagation_finds_nearest_known_spellings(spark, any_tables):
    seeds = [
        (spelling.strip().lower(), region)
        for spelling, region in collect_tuples(any_tables.aliases)
    ]
    unmatched_counts = {
        text: row_count
        for text, row_count in count_feed_spellings(any_tables, str.lower).items()
        if text not in dict(seeds)
    }
    matches = dict.fromkeys(
        unmatched_counts, (None, set())
    ) | brute_force.nearest_labels(seeds, unmatched_counts)
    expected = [
        (text, unmatched_counts[text], hops, *expected_region_match(regions))
        for text, (hops, regions) in matches.items()
    ]
    assert sorted(
        collect_tuples(queries.alias_propagation(spark, any_tables.folder))
    ) == sorted(expected)
    assert max(hops or 0 for hops, _ in matches.values()) > 1
