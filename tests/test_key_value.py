"""Tests for publishing counters to an external key-value store."""

import json
import sys
from pathlib import Path

import pytest

from fraudlens.config import CounterPolicy
from fraudlens.errors import StorageError
from fraudlens.jobs.counters import export_snapshot
from fraudlens.schema import HISTORY_SCHEMA
from fraudlens.session import records_to_dataframe
from fraudlens.sources.key_value import KeyValueStore
from fraudlens.streaming.ingest import IngestJob
from tests.support import at, payload, payment


def make_recording_store(log_path):
    """Return a store whose fake clients append each pipelined command batch to a file."""

    class Client:
        def __enter__(self):
            return self

        def __exit__(self, *_):
            pass

        def pipeline(self, transaction):
            self.commands = []
            return self

        def set(self, key, value, pxat):
            self.commands.append([key, value, pxat])

        def execute(self):
            with open(log_path, "a") as log_file:
                log_file.write(json.dumps(self.commands) + "\n")

    return KeyValueStore(Client, commands_per_trip=2)


def read_command_batches(log_path):
    return [json.loads(line) for line in Path(log_path).read_text().splitlines()]


def test_snapshot_export_writes_unexpired_entries_in_bounded_batches(spark, folder):
    payments = [
        payment(0, tipo_chave=9),
        *(payment(400, tipo_chave=key_type) for key_type in (1, 1, 2, 3)),
    ]
    log_path = f"{folder}/journal"
    history = records_to_dataframe(spark, payments, HISTORY_SCHEMA)
    export_snapshot(history, f"{folder}/entries", mirror=make_recording_store(log_path))
    expiry_ms = int(at(420 + 360).timestamp()) * 1000
    assert max(map(len, read_command_batches(log_path))) <= 2
    assert sorted(sum(read_command_batches(log_path), [])) == [
        [f"feature_store:tipo_chave:{key_type}:qtd_5min", count, expiry_ms]
        for key_type, count in ((1, "2"), (2, "1"), (3, "1"))
    ]


def test_older_window_does_not_overwrite_mirrored_count_or_extend_ttl(
    spark, feed, folder
):
    log_path = f"{folder}/journal"
    policy = CounterPolicy(key="account_id")
    mirror = make_recording_store(log_path)
    feed.send(payload(300))
    feed.send(payload(300), account_id=8)
    for seconds in ([300], [298, 299], [301]):
        feed.send(*map(payload, seconds), account_id=7)
        IngestJob(spark, folder, policy, mirror=mirror).run(feed.stream(), drain=True)
    writes_by_key = {}
    for key, *entry in sum(read_command_batches(log_path), []):
        writes_by_key.setdefault(key, []).append(entry)
    first_write, late_write, last_write = writes_by_key.pop(
        "feature_store:account_id:7:qtd_5min"
    )
    assert (first_write[0], last_write[0]) == ("1", "2")
    assert late_write == first_write and last_write[1] > first_write[1]
    assert {key: len(writes) for key, writes in writes_by_key.items()} == {
        "feature_store:account_id:8:qtd_5min": 1
    }


def test_missing_redis_package_raises_descriptive_error(monkeypatch):
    # The URL is a placeholder.
    monkeypatch.setitem(sys.modules, "redis", None)
    with pytest.raises(StorageError, match="package redis"):
        KeyValueStore.at("redis://counters.invalid")
