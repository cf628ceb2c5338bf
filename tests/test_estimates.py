"""Tests that approximate results stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from fraudlens.operators.distributions import (
    approx_bin_edges,
    hourly_latency,
    population_drift,
)
from fraudlens.operators.sketches import estimate_active_counts, daily_sketches
from fraudlens.plans import accounts, accounts_sql, ingest, scoring, training
from fraudlens.schema import FEATURES, HISTORY_SCHEMA, REQUEST_SCHEMA
from fraudlens.session import records_to_dataframe
from fraudlens.sources.catalog import Catalog
from tests.support import at, payment, request, rows, run_sql


def assert_quantile(actual, probability, sorted_values):
    assert actual in sorted_values
    assert bisect_left(sorted_values, actual) <= (probability + 0.001) * len(
        sorted_values
    )
    assert bisect_right(sorted_values, actual) >= (probability - 0.001) * len(
        sorted_values
    )


@pytest.mark.parametrize("size", [0, 1, 7, 30_000])
def test_bin_edges_are_quantiles_of_each_feature(spark, size):
    rng = random.Random(size)
    amounts = [rng.choice([0.0, -1.0, 1e12, *[rng.random()] * 5]) for _ in range(size)]
    records = [
        payment(0, valor_pix=value, hora_transacao=rng.randrange(24))
        for value in amounts
    ]
    actual = rows(
        approx_bin_edges(records_to_dataframe(spark, records, HISTORY_SCHEMA))
    )
    assert len(actual) == (4 * 31 if size else 0)
    sorted_values = {name: sorted(row[name] for row in records) for name in FEATURES}
    for name, edge_no, total, edge in actual:
        assert total == size
        assert_quantile(edge, edge_no / 32, sorted_values[name])


def test_latency_quantiles_use_only_finite_values(spark):
    rng = random.Random(1)
    latencies_by_hour = [
        sorted(rng.expovariate(0.1) for _ in range(size)) for size in (0, 1, 20, 25_000)
    ]
    requests = [
        request(0, hour * 3600, latency_ms=latency)
        for hour, latencies in enumerate(latencies_by_hour)
        for latency in [*latencies, None, math.nan, math.inf]
    ]
    actual = rows(hourly_latency(records_to_dataframe(spark, requests, REQUEST_SCHEMA)))
    assert actual[0] == (at(0), 3, 0, None, None, None)
    for (_, request_count, finite_count, *quantiles), latencies in zip(
        actual[1:], latencies_by_hour[1:], strict=True
    ):
        assert (request_count, finite_count) == (len(latencies) + 3, len(latencies))
        for quantile, probability in zip(quantiles, (0.5, 0.95, 0.99)):
            assert_quantile(quantile, probability, latencies)


def test_active_account_and_key_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_df = spark.createDataFrame(
        run_sql(accounts_sql.EXACT_ACTIVE_COUNTS, data_dir)
    )
    approx_df = accounts.distinct_keys_approx(spark, data_dir)
    for actual, expected in zip(
        rows(approx_df), rows(exact_df, *approx_df.columns), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_sketches_from_separate_loads_merge_over_seven_calendar_days(spark):
    def build_sketches(*events):
        records = [
            payment(day * 86_400, account_id=account_id, pay_key=key)
            for day, account_id, key in events
        ]
        return daily_sketches(records_to_dataframe(spark, records, HISTORY_SCHEMA))

    first_df = build_sketches((0, 1, ""), (0, 1, "a"), (6, None, None))
    second_df = build_sketches((0, 2, "a"), (7, 3, "A"))
    actual = [
        row[2:] for row in rows(estimate_active_counts(first_df.unionByName(second_df)))
    ]
    assert actual == [(3, 2, 2, 2, 2), (1, 0, 0, 2, 2), (1, 1, 1, 1, 1)]


def test_psi_is_zero_when_traffic_matches_baseline(spark):
    records = [payment(0, valor_pix=float(n - 20)) for n in range(100)]
    baseline_df = records_to_dataframe(spark, records, HISTORY_SCHEMA)
    requests_df = baseline_df.withColumnRenamed("event_time", "received_at")
    actual = rows(population_drift(baseline_df, requests_df), "bins", "requests", "psi")
    assert actual == [(2, 100, 0.0)] * 3 + [(10, 100, 0.0)]
    assert not rows(population_drift(baseline_df.limit(0), requests_df))


def test_sample_bin_edges_are_quantiles_of_training_set(spark, small_data_dir):
    examples = training.training_set(spark, small_data_dir).toPandas()
    actual = rows(training.feature_bin_edges(spark, small_data_dir))
    assert len(actual) == 4 * 31
    for name, edge_no, total, edge in actual:
        assert total == len(examples)
        assert_quantile(edge, edge_no / 32, sorted(examples[name]))


def test_sample_hourly_latency_percentiles_cover_all_requests(spark, small_data_dir):
    requests = rows(
        Catalog(spark, small_data_dir).requests(), "received_at", "latency_ms"
    )
    actual = rows(scoring.latency_percentiles(spark, small_data_dir))
    assert sum(request_count for _, request_count, *_ in actual) == len(requests)
    for start, _, finite_count, *quantiles in actual:
        latencies = [
            ms for time, ms in requests if 0 <= (time - start).total_seconds() < 3600
        ]
        finite_latencies = sorted(
            ms for ms in latencies if ms is not None and math.isfinite(ms)
        )
        assert finite_count == len(finite_latencies)
        for quantile, probability in zip(
            quantiles if finite_latencies else [], (0.5, 0.95, 0.99)
        ):
            assert_quantile(quantile, probability, finite_latencies)


def test_sample_heavy_hitters_are_within_error_bounds(spark, data_dir):
    payments = rows(ingest.accepted_records(spark, data_dir), "account_id", "pay_key")
    exact_counts = Counter(
        (entity_type, str(entity))
        for row in payments
        for entity_type, entity in zip(("account", "key"), row)
        if entity is not None
    )
    estimates = {
        row[:2]: row[3] for row in rows(ingest.stream_heavy_hitters(spark, data_dir))
    }
    total = len(payments)
    assert {
        entity for entity, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for entity, estimate in estimates.items():
        assert (
            exact_counts[entity] >= 0.004 * total
            and abs(estimate - exact_counts[entity]) <= 0.001 * total
        )
