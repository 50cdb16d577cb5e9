"""Check that each query with a plain SQL equivalent returns the same schema and rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from paysift.queries import (
    detection,
    detection_sql,
    features,
    features_sql,
    flows,
    flows_sql,
    graph,
    graph_sql,
    loading,
    loading_sql,
    reports,
    reports_sql,
    screening,
    screening_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    detection.detection_run_skip_ml: detection_sql.SUMMARY_WITHOUT_MODELS,
    loading.load_payments_csv: loading_sql.ACCEPTED_LINES,
    loading.payment_line_rejects: loading_sql.REJECTED_LINES,
    loading.load_accounts_csv: loading_sql.LOADED_ACCOUNTS,
    loading.load_and_summarize: loading_sql.LOADING_TOTALS,
    loading.validate_payments: loading_sql.PAYMENT_STATUSES,
    loading.repeated_payments: loading_sql.REPEATED_PAYMENTS,
    loading.unregistered_accounts: loading_sql.UNREGISTERED_ACCOUNTS,
    loading.append_delivery: loading_sql.STORED_ROWS_BY_DAY,
    loading.edge_table_upsert: loading_sql.MERGED_EDGES,
    loading.account_profile_upsert: loading_sql.MERGED_PROFILES,
    features.feature_matrix_exact: features_sql.EXACT_FEATURES,
    features.row_features: features_sql.ROW_FEATURES,
    features.payment_format_index: features_sql.FORMAT_CODES,
    features.sender_profiles: features_sql.SENDER_PROFILES,
    features.receiver_profiles: features_sql.RECEIVER_PROFILES,
    features.impute_features: features_sql.IMPUTED_FEATURES,
    features.point_in_time_features: features_sql.POINT_IN_TIME_PROFILES,
    features.sender_velocity_24h: features_sql.SENDER_VELOCITY,
    features.payment_graph_features: features_sql.GRAPH_FEATURES,
    features.delivery_feature_drift: features_sql.FEATURE_DRIFT,
    screening.confusion_metrics: screening_sql.CONFUSION_METRICS,
    screening.auc_exact: screening_sql.EXACT_AUC,
    screening.best_model: screening_sql.BEST_MODEL,
    screening.threshold_sweep: screening_sql.THRESHOLD_SWEEP,
    screening.average_precision: screening_sql.AVERAGE_PRECISION,
    screening.daily_alert_queue: screening_sql.DAILY_ALERT_QUEUE,
    screening.two_layer_account_alerts: screening_sql.TWO_LAYER_ALERTS,
    graph.graph_analysis: graph_sql.GRAPH_COUNTS,
    graph.graph_edges: graph_sql.EDGE_TABLE,
    graph.degree_distribution: graph_sql.DEGREE_DISTRIBUTION,
    graph.fan_out_accounts: graph_sql.FAN_OUTS,
    graph.fan_in_accounts: graph_sql.FAN_INS,
    graph.owner_level_fans: graph_sql.OWNER_FANS,
    graph.payment_cycles: graph_sql.LABELLED_CYCLES,
    graph.cycles_by_length: graph_sql.CYCLES_BY_LENGTH,
    graph.cross_border_cycles: graph_sql.CROSS_BORDER_CYCLES,
    graph.new_cycles_from_delivery: graph_sql.NEW_CYCLES,
    graph.flagged_accounts: graph_sql.FLAGGED_ACCOUNTS,
    graph.largest_patterns: graph_sql.LARGEST_PATTERNS,
    graph.pattern_severity: graph_sql.PATTERN_SEVERITY,
    graph.graph_flag_quality: graph_sql.FLAG_QUALITY,
    graph.scatter_gather: graph_sql.SCATTER_GATHER_PAIRS,
    graph.circular_flow_groups: graph_sql.CIRCULAR_FLOW_GROUPS,
    flows.fan_bursts: flows_sql.FAN_BURSTS,
    flows.gather_scatter: flows_sql.GATHER_SCATTER_TURNS,
    flows.stack_chains: flows_sql.STACK_CHAINS,
    flows.random_chains: flows_sql.RELAY_STARTS,
    flows.time_ordered_cycles: flows_sql.TIME_ORDERED_CYCLES,
    flows.trace_laundered_funds: flows_sql.EXPOSED_ACCOUNTS,
    flows.laundering_cases: flows_sql.LAUNDERING_CASES,
    reports.class_distribution: reports_sql.CLASS_DISTRIBUTION,
    reports.amount_p99_by_class: reports_sql.AMOUNT_RANGES,
    reports.amount_histogram: reports_sql.AMOUNT_HISTOGRAM,
    reports.laundering_rate_by_segment: reports_sql.SEGMENT_RATES,
    reports.country_corridors: reports_sql.COUNTRY_CORRIDORS,
    reports.common_currency_turnover: reports_sql.ACCOUNT_TURNOVER,
    streams.stream_load_deliveries: streams_sql.FILE_RECONCILIATION,
    streams.stream_hourly_totals: streams_sql.HOURLY_TOTALS,
    streams.stream_fan_alerts: streams_sql.FAN_ALERTS,
    streams.stream_pass_through: streams_sql.PASS_THROUGH_PAIRS,
    streams.stream_cycle_alerts: streams_sql.CYCLE_ALERTS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""

    def compare_with_sql(query, data_dir):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare_with_sql, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, tables, query):
    comparisons[query, tables].result()
