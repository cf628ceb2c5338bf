"""Every query with an exact result agrees with its plain SQL statement."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from fraudlens.plans import (
    accounts,
    accounts_sql,
    backtests,
    backtests_sql,
    counters,
    counters_sql,
    evaluation,
    evaluation_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    scoring,
    scoring_sql,
    training,
    training_sql,
)
from tests.support import assert_same_rows, run_sql

EXACT_QUERIES = {
    ingest.parse_messages: ingest_sql.PARSED_MESSAGES,
    ingest.accepted_records: ingest_sql.ACCEPTED_PAYMENTS,
    ingest.rejected_records: ingest_sql.REJECTED_MESSAGES,
    ingest.dead_letter_reasons: ingest_sql.REJECTION_REASONS,
    ingest.dead_letter_replay: ingest_sql.RECOVERED_PAYMENTS,
    ingest.payload_field_census: ingest_sql.PAYLOAD_FIELD_PROFILE,
    ingest.stream_ingest: ingest_sql.ROUTED_MESSAGES,
    ingest.stream_ingest_restart: ingest_sql.ROUTES_AFTER_RESTART,
    ingest.stream_guarded_ingest: ingest_sql.VALIDATED_ROUTES,
    ingest.stream_subscribe_latest: ingest_sql.SUBSCRIPTION_PROGRESS,
    ingest.stream_dead_letters: ingest_sql.DEAD_LETTER_BYTES,
    ingest.stream_drop_resends: ingest_sql.DISTINCT_EVENTS,
    ingest.stream_unpublished_requests: ingest_sql.UNPUBLISHED_REQUESTS,
    history.history_quality_profile: history_sql.QUALITY_PROFILE,
    history.history_backfill_merge: history_sql.BACKFILL_EFFECT,
    history.label_merge: history_sql.RELABELLED_HISTORY,
    history.label_maturity: history_sql.VERDICT_DELAYS,
    history.stream_label_join: history_sql.LABELLED_EXAMPLES,
    counters.window_counts: counters_sql.HISTORY_WINDOW_COUNTS,
    counters.window_counts_upsert: counters_sql.UPSERTED_WINDOW_COUNTS,
    counters.feature_versions: counters_sql.COUNTER_VERSIONS,
    counters.feature_snapshot_export: counters_sql.COUNTER_SNAPSHOT,
    counters.feature_lookup_asof: counters_sql.COUNTS_AS_OF_PAYMENTS,
    counters.feature_lookup: counters_sql.LOOKUP_STATUS,
    counters.feature_outages: counters_sql.EXPIRY_GAPS,
    counters.stale_overwrite_impact: counters_sql.STALE_READS,
    counters.served_count_audit: counters_sql.SERVING_SKEW,
    counters.watermark_loss_sweep: counters_sql.LATENESS_LOSSES,
    counters.stream_window_counts: counters_sql.TOPIC_WINDOW_COUNTS,
    counters.stream_late_data: counters_sql.COUNTS_WITHOUT_LATE_MESSAGES,
    counters.stream_sliding_counts: counters_sql.SLIDING_COUNTS,
    accounts.distinct_keys_per_account: accounts_sql.RECENT_DISTINCT_KEYS,
    accounts.distinct_payers_per_key: accounts_sql.RECENT_DISTINCT_PAYERS,
    accounts.account_trailing_velocity: accounts_sql.TRAILING_ACTIVITY,
    accounts.key_reputation_asof: accounts_sql.KEY_REPUTATION,
    accounts.fraud_rings: accounts_sql.FRAUD_RINGS,
    accounts.stream_account_features: accounts_sql.ACCOUNT_WINDOW_FEATURES,
    accounts.stream_account_bursts: accounts_sql.ACCOUNT_BURSTS,
    scoring.validate_requests: scoring_sql.VALIDATED_REQUESTS,
    scoring.decide_requests: scoring_sql.REQUEST_DECISIONS,
    scoring.stream_decisions: scoring_sql.DECISIONS_ACROSS_ROLLOUT,
    scoring.stream_decision_metrics: scoring_sql.DECISION_METRICS,
    scoring.closed_loop_decisions: scoring_sql.CLOSED_LOOP_DECISIONS,
    backtests.decision_summary: backtests_sql.DAILY_DECISIONS,
    backtests.decision_replay: backtests_sql.REPLAYED_DECISIONS,
    backtests.velocity_threshold_sweep: backtests_sql.THRESHOLD_SWEEP,
    backtests.velocity_definition_compare: backtests_sql.FIRINGS_BY_DEFINITION,
    backtests.velocity_override: backtests_sql.OVERRIDDEN_REQUESTS,
    backtests.decision_outcomes: backtests_sql.OUTCOMES_BY_VERDICT,
    backtests.retry_decision_flips: backtests_sql.FLIPPED_RETRIES,
    backtests.review_queue: backtests_sql.RISKIEST_APPROVED,
    training.training_set: training_sql.TRAINING_ROWS,
    training.training_row_count: training_sql.USABLE_ROW_COUNTS,
    evaluation.score_latest_model: evaluation_sql.HISTORY_SCORES,
    evaluation.pr_curve: evaluation_sql.PRECISION_RECALL_CURVE,
    evaluation.cutoff_cost_sweep: evaluation_sql.AMOUNTS_BY_CUTOFF,
    evaluation.pr_auc_by_version: evaluation_sql.PR_AUC_BY_VERSION,
    evaluation.score_calibration: evaluation_sql.CALIBRATION_BANDS,
    evaluation.daily_model_quality: evaluation_sql.DAILY_QUALITY,
    evaluation.model_version_flips: evaluation_sql.PREDICTION_FLIPS,
    evaluation.score_explanations: evaluation_sql.FEATURE_CONTRIBUTIONS,
    evaluation.feature_drift: evaluation_sql.POPULATION_DRIFT,
}

#: Operators that compare all pairs of rows, or that hand rows to Python.
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def runs(spark, data_dir, request):
    """The selected queries, run a few at a time because each leaves most cores idle.

    Beside its rows, each gives the plans of its result and of all that it stored on the way.
    """
    plans = defaultdict(list)
    frame_type = type(spark.range(0))

    def noting_plan(store):
        def noted(frame):
            plan = frame._jdf.queryExecution().sparkPlan().toString()
            plans[frame.sparkSession.conf.get("test.query", None)].append(plan)
            return store(frame)

        return noted

    def run(query):
        session = spark.newSession()
        session.conf.set("test.query", query.__name__)
        return (
            noting_plan(frame_type.toArrow)(query(session, data_dir)),
            plans[query.__name__],
        )

    selected = [item for item in request.session.items if item.path == request.path]
    queries = [item.callspec.params["query"] for item in selected]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(frame_type, "write", property(noting_plan(frame_type.write.fget)))
        patch.setattr(frame_type, "checkpoint", noting_plan(frame_type.checkpoint))
        yield {query: pool.submit(run, query) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_its_sql_without_a_slow_operator(runs, data_dir, query):
    found, plans = runs[query].result()
    assert_same_rows(found, run_sql(EXACT_QUERIES[query], data_dir))
    assert not [name for name in SLOW_OPERATORS for plan in plans if name in plan]
