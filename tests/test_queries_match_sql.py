"""Tests that every deterministic query matches its DuckDB reference SQL on edge-case data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cartcast.plans import (
    audits,
    audits_sql,
    evaluation,
    evaluation_sql,
    events,
    events_sql,
    explore,
    explore_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    serving,
    serving_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from cartcast.sources.scratch import materialize
from tests.comparison import assert_matches_sql, get_physical_plan

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")

QUERIES = [
    (ingest.ingest_csv_export, ingest_sql.LOADED_TOTALS_SQL),
    (ingest.ingest_product_catalog, ingest_sql.PRODUCT_CATALOG_SQL),
    (ingest.infer_csv_schema, ingest_sql.INFERRED_SCHEMA_SQL),
    (ingest.csv_damaged_records, ingest_sql.MALFORMED_RECORDS_SQL),
    (explore.explore_overview, explore_sql.OVERVIEW_SQL),
    (explore.describe_tables, explore_sql.DESCRIBED_TABLES_SQL),
    (explore.orders_by_weekday, explore_sql.ORDERS_BY_WEEKDAY_SQL),
    (explore.orders_by_hour, explore_sql.ORDERS_BY_HOUR_SQL),
    (explore.orders_by_gap, explore_sql.ORDERS_BY_GAP_SQL),
    (explore.frequent_user_count, explore_sql.FREQUENT_USER_COUNT_SQL),
    (explore.basket_sizes, explore_sql.BASKET_SIZES_SQL),
    (explore.class_value_counts, explore_sql.CLASS_VALUE_COUNTS_SQL),
    (explore.lines_with_department, explore_sql.LINES_WITH_DEPARTMENT_SQL),
    (explore.department_reorder_rate, explore_sql.DEPARTMENT_REORDER_RATE_SQL),
    (explore.aisle_reorder_rate, explore_sql.AISLE_REORDER_RATE_SQL),
    (explore.user_order_lines, explore_sql.USER_ORDER_LINES_SQL),
    (explore.products_bought_together, explore_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (features.order_history, features_sql.ORDER_HISTORY_SQL),
    (features.target_lines, features_sql.TARGET_LINES_SQL),
    (features.user_features, features_sql.USER_FEATURES_SQL),
    (features.product_features, features_sql.PRODUCT_FEATURES_SQL),
    (features.user_product_features, features_sql.PAIR_FEATURES_SQL),
    (features.label_candidates, features_sql.LABELLED_CANDIDATES_SQL),
    (features.build_final_dataset, features_sql.FINAL_DATASET_SQL),
    (features.build_labelled_users_dataset, features_sql.LABELLED_USERS_DATASET_SQL),
    (features.model_input, features_sql.MODEL_INPUT_SQL),
    (features.refresh_pair_features, features_sql.REFRESHED_PAIR_FEATURES_SQL),
    (features.user_profile, features_sql.USER_PROFILE_SQL),
    (features.product_profile, features_sql.PRODUCT_PROFILE_SQL),
    (features.build_history_only_dataset, features_sql.HISTORY_ONLY_DATASET_SQL),
    (features.target_basket_features, features_sql.TARGET_BASKET_FEATURES_SQL),
    (storage.publish_feature_store, storage_sql.FEATURE_STORE_ENTRIES_SQL),
    (storage.migrate_feature_datasets, storage_sql.MIGRATED_TOTALS_SQL),
    (storage.warehouse_inventory, storage_sql.INVENTORY_SQL),
    (storage.reconcile_feature_counts, storage_sql.RECONCILED_COUNTS_SQL),
    (audits.duplicate_key_audit, audits_sql.DUPLICATE_KEYS_SQL),
    (audits.dangling_key_audit, audits_sql.ORPHAN_KEYS_SQL),
    (audits.users_without_history, audits_sql.USERS_WITHOUT_HISTORY_SQL),
    (audits.reordered_flag_audit, audits_sql.INVALID_REORDERED_FLAGS_SQL),
    (audits.dataset_null_counts, audits_sql.DATASET_NULL_COUNTS_SQL),
    (audits.distinct_feature_rows, audits_sql.DISTINCT_FEATURE_ROWS_SQL),
    (audits.feature_label_correlations, audits_sql.LABEL_CORRELATIONS_SQL),
    (evaluation.baseline_scores, evaluation_sql.BASELINE_SCORES_SQL),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX_SQL),
    (evaluation.evaluation_metrics, evaluation_sql.EVALUATION_METRICS_SQL),
    (evaluation.classification_report, evaluation_sql.CLASSIFICATION_REPORT_SQL),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC_SQL),
    (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP_SQL),
    (evaluation.score_calibration, evaluation_sql.SCORE_CALIBRATION_SQL),
    (evaluation.basket_accuracy, evaluation_sql.BASKET_ACCURACY_SQL),
    (evaluation.prediction_preview, evaluation_sql.PREDICTION_PREVIEW_SQL),
    (events.order_event_clock, events_sql.EVENT_CLOCK_SQL),
    (events.replay_order_events, events_sql.REPLAYED_EVENTS_SQL),
    (events.decode_order_messages, events_sql.DECODED_MESSAGES_SQL),
    (events.message_lateness, events_sql.MESSAGE_LATENESS_SQL),
    (events.topic_gaps, events_sql.TOPIC_GAPS_SQL),
    (events.topic_backlog, events_sql.TOPIC_BACKLOG_SQL),
    (events.absorb_streamed_orders, events_sql.MERGED_LINES_SQL),
    (streams.stream_basket_items, streams_sql.BASKET_ITEMS_SQL),
    (streams.stream_rejected_messages, streams_sql.REJECTED_MESSAGES_SQL),
    (streams.stream_distinct_orders, streams_sql.DISTINCT_ORDERS_SQL),
    (streams.stream_product_totals, streams_sql.PRODUCT_TOTALS_SQL),
    (streams.stream_cold_start_rates, streams_sql.COLD_START_RATES_SQL),
    (streams.stream_enrich_features, streams_sql.ENRICHED_ITEMS_SQL),
    (streams.stream_scores_with_restart, streams_sql.SCORED_ITEMS_SQL),
    (serving.stream_prediction_lists, serving_sql.PREDICTION_LISTS_SQL),
    (serving.stream_upsert_predictions, serving_sql.LATEST_LISTS_SQL),
    (serving.expire_predictions, serving_sql.UNEXPIRED_LISTS_SQL),
    (serving.stream_expiring_store, serving_sql.CACHE_RESIDENCY_SQL),
    (serving.serve_prediction_requests, serving_sql.ANSWERED_REQUESTS_SQL),
    (serving.request_hit_rates, serving_sql.REQUEST_HIT_RATES_SQL),
]

# Reports that return rows even when the input tables are empty.
NONEMPTY_ON_EMPTY_INPUT = {
    ingest.ingest_csv_export,
    explore.explore_overview,
    explore.describe_tables,
    explore.frequent_user_count,
    storage.reconcile_feature_counts,
    audits.duplicate_key_audit,
    audits.dangling_key_audit,
    audits.feature_label_correlations,
    evaluation.evaluation_metrics,
    evaluation.classification_report,
    evaluation.roc_auc,
    evaluation.threshold_sweep,
}


def make_query_params(queries):
    return [pytest.param(query, sql, id=query.__name__) for query, sql in queries]


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that is written.

    When a query returns materialized data, the result's own plan shows only a scan.
    """
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    return plans


def test_plan_check_covers_materialized_dataframes(spark, written_plans):
    materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs")
    assert UNSCALABLE_OPERATORS.search("".join(written_plans))


@pytest.mark.parametrize(("query", "sql"), make_query_params(QUERIES))
def test_query_matches_sql_with_scalable_plan(
    spark, odd_dir, written_plans, query, sql
):
    result_df = query(spark, odd_dir)
    assert_matches_sql(result_df, sql, odd_dir)
    assert not UNSCALABLE_OPERATORS.search(
        "".join([*written_plans, get_physical_plan(result_df)])
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    make_query_params(case for case in QUERIES if case[0] in NONEMPTY_ON_EMPTY_INPUT),
)
def test_report_on_empty_tables_matches_sql(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
