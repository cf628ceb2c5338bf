"""Tests for recomputing counters from payment history."""

import random
from collections import Counter

import pytest

from fraudlens.config import CounterPolicy
from fraudlens.errors import StorageError
from fraudlens.jobs.counters import WindowCountTable, backfill_versions, export_snapshot
from fraudlens.operators.backtests import compare_window_definitions
from fraudlens.operators.counters import with_count_as_of
from fraudlens.schema import HISTORY_SCHEMA
from fraudlens.session import records_to_dataframe
from fraudlens.sources.batch_table import BatchTable
from tests.support import ORIGIN, at, payment, rows


def history(spark, seconds, **fields):
    return records_to_dataframe(
        spark, [payment(second, **fields) for second in seconds], HISTORY_SCHEMA
    )


def expected_published_count(second, seconds, policy):
    """Compute by brute force the count visible at ``second``, given one key's event times."""
    refresh = policy.refresh_seconds
    window = policy.window_seconds
    earlier = [other for other in seconds if other // refresh < second // refresh]
    if (
        not earlier
        or second - (max(earlier) // refresh + 1) * refresh >= policy.ttl_seconds
    ):
        return 0
    return sum(other // window == max(earlier) // window for other in earlier)


def random_event_seconds(seed):
    """Generate bursty event times around two midnights: ``ORIGIN`` and the Unix epoch."""
    rng = random.Random(seed)
    burst_starts = [
        base + rng.randrange(-1500, 1500) for base in [0, -ORIGIN.timestamp()] * 8
    ]
    return [
        start + rng.randrange(90)
        for start in burst_starts
        for _ in range(rng.randrange(20))
    ]


def test_count_is_visible_after_refresh_until_replaced_or_expired(spark):
    first_key_df = history(spark, [*range(11), 30, 305, 330, 720])
    second_key_df = history(spark, [*range(10), 30], tipo_chave=2)
    counts_df = with_count_as_of(first_key_df.unionByName(second_key_df))
    actual = rows(counts_df, "tipo_chave", "event_time", "recent_count")
    assert [count for *_, count in actual] == [0] * 11 + [11, 12, 1, 0] + [0] * 10 + [
        10
    ]


@pytest.mark.parametrize(
    "policy",
    [CounterPolicy(), CounterPolicy("account_id", 60, 20, 200)],
    ids=["default", "custom"],
)
def test_counts_as_of_each_payment_match_brute_force(spark, policy):
    seconds_by_key = {key: random_event_seconds(key) for key in (1, 2, 3)}
    records = [
        payment(second, **{policy.key: key})
        for key in seconds_by_key
        for second in seconds_by_key[key]
    ]
    counts_df = with_count_as_of(
        records_to_dataframe(spark, records, HISTORY_SCHEMA), policy
    )
    assert rows(counts_df, policy.key, "event_time", "recent_count") == sorted(
        (key, at(second), expected_published_count(second, seconds, policy))
        for key, seconds in seconds_by_key.items()
        for second in seconds
    )


def test_null_keys_do_not_share_a_counter(spark):
    counts_df = with_count_as_of(
        history(spark, [0, 40, 80]), CounterPolicy(key="account_id")
    )
    assert rows(counts_df, "recent_count") == [(0,)] * 3


def test_window_definitions_match_brute_force(spark):
    seconds, expected = random_event_seconds(7), {}
    for second in seconds:
        published = expected_published_count(second, seconds, CounterPolicy()) > 10
        trailing = sum(0 < second - other <= 300 for other in seconds) > 10
        tumbling = sum(other // 300 == second // 300 for other in seconds) > 10
        counts = expected.setdefault(at(second).date(), Counter())
        counts.update(
            dict(enumerate([1, published, trailing, tumbling, published != trailing]))
        )
    assert rows(compare_window_definitions(history(spark, seconds))) == sorted(
        (day, 1, *(counts[i] for i in range(5))) for day, counts in expected.items()
    )


def test_policy_requires_refresh_interval_to_divide_evenly():
    with pytest.raises(ValueError, match="must divide"):
        CounterPolicy(refresh_seconds=7)


def test_backfill_rerun_replaces_stored_versions(spark, folder):
    backfill_versions(history(spark, [5]), folder)
    versions_df = backfill_versions(history(spark, [-1, 0, 1, 45, 900]), folder)
    assert rows(BatchTable(spark, folder, versions_df.schema).latest()) == [
        (1, at(0), at(-300), 1, at(30)),
        (1, at(30), at(0), 2, at(60)),
        (1, at(60), at(0), 3, at(420)),
        (1, at(930), at(900), 1, at(1290)),
    ]


def test_snapshot_writes_only_unexpired_entries(spark, folder):
    payments_df = history(spark, [0, 1]).unionByName(
        history(spark, [10, 310, 311, 395], tipo_chave=2)
    )
    entries_df = export_snapshot(payments_df, folder, clock=at(390))
    format_key = "feature_store:tipo_chave:{}:qtd_5min".format
    assert rows(entries_df) == [
        (format_key(1), "2", at(0), at(390), False),
        (format_key(2), "2", at(300), at(690), True),
    ]
    assert rows(spark.read.parquet(folder), "store_key") == [(format_key(2),)]


def test_upsert_is_idempotent_and_rejects_out_of_order_batches(spark, folder):
    table = WindowCountTable(spark, folder)
    table.add(history(spark, [0, 1, 300]), 0)
    for _ in range(2):
        table.add(history(spark, [2, 600]), 5)
    assert rows(table.counts()) == [
        (1, at(0), 3, 1, "updated"),
        (1, at(300), 1, 0, "kept"),
        (1, at(600), 1, 1, "inserted"),
    ]
    with pytest.raises(StorageError, match="cannot follow"):
        table.add(history(spark, [3]), 4)
