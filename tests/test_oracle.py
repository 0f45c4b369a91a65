"""Every report with reference SQL returns the same rows as DuckDB."""

import os

import pytest

from listingforge.plans import (catalogue, grading_reports, history, manufacturers, nightly, reassignment,
                                review, suggestions)
from listingforge.streaming import jobs as streams
from tests.oracle import assert_same

CASES = [
    (grading_reports, name) for name in (
        "listing_features", "demand_order", "ordered_training_split", "listing_tokens",
        "holdout_accuracy_gate", "training_vocabulary", "listing_term_counts", "grade_priors",
        "grade_term_counts", "predict_grades", "grade_posteriors", "holdout_confusion_matrix",
        "grade_precision_recall", "majority_grade_baseline", "top_terms_per_grade",
        "grade_transition_matrix", "grade_listings", "grading_sync_events",
        "grade_writes_by_class", "regraded_asset_snapshot", "grade_changes_only",
        "grade_unquoted_listings")
] + [
    (reassignment, name) for name in (
        "name_search", "name_pattern_search", "manufacturer_digit_lookup", "reassignment_plan",
        "reassignment_change_log", "reassign_manufacturer", "reassigned_asset_snapshot",
        "reassignment_sync_events", "revert_reassignment", "batch_reassign_manufacturers",
        "reassignment_request_preview", "reassignment_conflicts", "manufacturer_id_collisions")
] + [
    (catalogue, name) for name in (
        "available_listings", "eligible_media", "quote_media_counts", "representative_media",
        "catalogue_profile", "asset_quarantine", "status_values", "media_type_values",
        "sync_queue_tag_values", "repeated_quote_lines", "orphan_quote_lines",
        "clean_quote_lines", "ungraded_listing_reasons", "latest_sync_event_per_entity",
        "grade_mix_by_manufacturer", "quote_demand_by_grade")
] + [
    (manufacturers, "correct_manufacturers_by_name"), (manufacturers, "merge_duplicate_manufacturers"),
    (history, "sync_queue_backlog"), (history, "grading_model_versions"),
    (history, "quotes_after_runs"), (suggestions, "listings_quoted_together"),
    (review, "explain_grade_changes"), (review, "stored_model_accuracy"),
    (nightly, "nightly_catalogue_update"),
] + [(streams, "stream_daily_quote_counts")]


def _dirs(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("module, name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, data_root, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    for tables in _dirs(data_root):
        assert_same(getattr(module, name)(spark, tables), tables, sql)
