"""Incremental Silver loads: append newly landed rows and replay quarantined rows against an updated lookup."""

from pyspark.sql import DataFrame, Row

from rollbook.operators import bloom, limits
from rollbook.operators.numbering import cluster_by_key, is_clustered_by
from rollbook.operators.sizing import small_task_settings
from rollbook.plans import cleaning, silver
from rollbook.plans.bronze import BRONZE
from rollbook.plans.silver import QUARANTINE, SEEN_ROWS, SILVER
from rollbook.sources.scratch import materialize, scratch_scope
from rollbook.sources.warehouse import Change, Snapshot


def _next_run_id(snapshot: Snapshot) -> int:
    return snapshot.notes(SILVER).get("last_run", 0) + 1


def _filter_new_rows(
    landed: DataFrame, processed: DataFrame, is_clustered: bool
) -> DataFrame:
    """Deduplicate ``landed``, keeping first occurrences, and drop rows whose ``row_hash`` is in ``processed``.

    A Bloom filter of the new hashes prefilters the processed hashes, so a small run shuffles few of them.
    In a large run, only candidate duplicates enter the join.
    If ``landed`` is clustered by ``bronze_id`` (``is_clustered``), so is the result.
    """
    deduplicated = cleaning.deduplicate_rows(
        cleaning.with_file_key(landed).drop("source_file"), is_clustered
    )
    incoming = materialize(cleaning.with_row_hash(deduplicated))
    if processed.isEmpty():
        return incoming
    seen_hashes = bloom.prefilter_by_keys(
        processed.select("row_hash"), incoming, "row_hash"
    )
    if limits.input_bytes(incoming) <= limits.ONE_TASK_BYTES:
        return incoming.join(seen_hashes.distinct(), "row_hash", "left_anti")
    duplicate_filter = bloom.DuplicateKeyFilter(
        incoming.select("row_hash").union(seen_hashes), ["row_hash"]
    )
    (unseen, candidates), (_, candidate_hashes) = duplicate_filter.split(
        incoming
    ), duplicate_filter.split(seen_hashes)
    false_positives = candidates.join(
        candidate_hashes.distinct(), "row_hash", "left_anti"
    )
    return unseen.unionByName(
        materialize(
            cluster_by_key(false_positives, "bronze_id")
            if is_clustered
            else false_positives
        )
    )


@scratch_scope()
def catch_up(change: Change, aliases: DataFrame) -> Row:
    """Clean the rows added to Bronze since the last run, skipping duplicates of earlier Bronze rows."""
    high_watermark = 0
    if SILVER in change:
        processed_ids = (
            change.read(SILVER)
            .select("bronze_id")
            .union(change.read(QUARANTINE).select("bronze_id"))
        )
        high_watermark = processed_ids.selectExpr(
            "coalesce(max(bronze_id), 0)"
        ).first()[0]
    landed = change.read(BRONZE).filter(f"bronze_id > {high_watermark}")
    processed = change.read(BRONZE).filter(f"bronze_id <= {high_watermark}")
    with small_task_settings(landed):
        is_clustered = is_clustered_by(landed, "bronze_id")
        validated = silver.settle(
            cleaning.validate_rows(
                _filter_new_rows(landed, processed, is_clustered), aliases
            ),
            landed,
            in_runs=is_clustered,
        )
        return silver.store(change, validated, landed, _next_run_id(change))


def record_processed_rows(change: Change, landed: DataFrame) -> None:
    """Record the hashes of the rows used to rebuild Silver, so that `append_new_rows` can resume from there."""
    change.replace(
        SEEN_ROWS, cleaning.with_row_hash(landed).select("row_hash").distinct()
    )


@scratch_scope()
def append_new_rows(
    change: Change, landed: DataFrame, aliases: DataFrame, run_no: int
) -> Row:
    """Clean and append a batch from outside the warehouse, skipping rows already processed by earlier runs."""
    if SILVER in change and SEEN_ROWS not in change:
        raise ValueError(
            "Silver was rebuilt; first call remember() with the rows that it was built from"
        )
    change.create(SEEN_ROWS, "row_hash string")
    with small_task_settings(landed):
        is_clustered = is_clustered_by(landed, "bronze_id")
        new_rows = _filter_new_rows(landed, change.read(SEEN_ROWS), is_clustered)
        change.append(SEEN_ROWS, new_rows.select("row_hash"))
        validated = silver.settle(
            cleaning.validate_rows(new_rows, aliases), landed, in_runs=is_clustered
        )
        return silver.store(change, validated, landed, run_no)


def with_official_names(aliases: DataFrame) -> DataFrame:
    """The lookup extended so that every official name that is no spelling yet stands for itself."""
    identity_aliases = aliases.selectExpr(
        "region_name AS spelling", "region_name"
    ).distinct()
    return aliases.unionByName(identity_aliases.join(aliases, "spelling", "left_anti"))


def replay_unknown_regions(change: Change, aliases: DataFrame) -> DataFrame:
    """Revalidate rows quarantined for an unknown region against all rules and return the validation results.

    Recovered rows move to Silver. Rows that now fail a later rule stay in quarantine with the new reason.
    Both are appended to the quality log, which keeps the earlier rejections as history.
    """
    is_unknown_region = f"issue_type <=> '{cleaning.UNKNOWN_REGION}'"
    quarantine = change.read(QUARANTINE)
    replay_rows = quarantine.filter(is_unknown_region).selectExpr(
        "* EXCEPT (issue_type, original_value)", "1L AS copies"
    )
    with small_task_settings(quarantine):
        validated = materialize(
            cleaning.validate_rows(cleaning.with_file_key(replay_rows), aliases)
        )
        reclassified = validated.filter(f"NOT {is_unknown_region}")
        if not reclassified.isEmpty():
            change.replace(
                QUARANTINE, quarantine.join(reclassified, "bronze_id", "left_anti")
            )
            silver.store(
                change,
                silver.settle(reclassified, quarantine),
                quarantine,
                _next_run_id(change),
            )
    return validated
