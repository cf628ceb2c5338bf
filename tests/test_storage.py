"""Tests for batch tables, the shared workspace and topics."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fraudlens.errors import StorageError
from fraudlens.schema import (
    HEADERS,
    HISTORY_SCHEMA,
    INT,
    MESSAGE_SCHEMA,
    STRING,
    build_schema,
)
from fraudlens.session import records_to_dataframe
from fraudlens.sources.append_table import AppendTable
from fraudlens.sources.batch_table import BatchTable
from fraudlens.sources.files import HadoopFileSystem
from fraudlens.sources.history import read_history
from fraudlens.sources.keyed_table import ChangeLog, KeyedTable
from fraudlens.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka_records,
    scram_options,
    to_kafka_records,
)
from fraudlens.workspace import new_scratch_path, get_checkpoint_dir
from tests.support import ORIGIN, assert_same_rows, message, payment, rows

SCHEMA = build_schema(key=INT, value=STRING)


def make_key_value_df(spark, **keys_by_value):
    return records_to_dataframe(
        spark,
        [{"key": key, "value": value} for value, key in keys_by_value.items()],
        SCHEMA,
    )


def test_batch_table_supports_full_and_versioned_reads(spark, folder):
    table = BatchTable(spark, folder, SCHEMA)
    assert rows(table.read()) == rows(table.latest()) == []
    table.write(make_key_value_df(spark, z=1, y=2), 9)
    table.write(make_key_value_df(spark, a=1))
    assert rows(table.read()) == [(1, "a"), (1, "z"), (2, "y")]
    assert rows(table.latest()) == rows(table.version_before(50)) == [(1, "a")]
    assert rows(table.version_before(10)) == [(1, "z"), (2, "y")]
    assert rows(table.version_before(9)) == []


def test_upsert_keeps_latest_value_per_key_across_generations(spark, folder):
    table = KeyedTable(spark, folder, SCHEMA, ["key"], fold_after=2)
    assert rows(table.read()) == []
    batches = {
        3: {"z": 1, "y": 2, "x": None},
        4: {"a": 1},
        9: {"b": 3},
        10: {"c": None},
    }
    for batch_id, updates in batches.items():
        table.upsert(make_key_value_df(spark, **updates), batch_id)
    for replayed_id in batches:
        table.upsert(make_key_value_df(spark, ignored=1), replayed_id)
    assert rows(table.read()) == [
        (1, "a", 4),
        (2, "y", 3),
        (3, "b", 9),
        (None, "c", 10),
    ]
    assert all("/generation=9/" in path for path in table.read().inputFiles())
    with pytest.raises(StorageError, match="cannot follow"):
        table.upsert(make_key_value_df(spark, late=1), 5)


def test_merge_combines_and_rewrites_only_incoming_keys(spark, folder):
    def get_min_per_key(df):
        return df.groupBy("key").agg(F.min("value").alias("value"))

    table = KeyedTable(spark, folder, SCHEMA, ["key"])
    table.merge(
        make_key_value_df(spark, m=1, n=1, o=2, p=3, q=None), 0, get_min_per_key
    )
    table.merge(make_key_value_df(spark, a=1, y=2, z=None), 1, get_min_per_key)
    assert rows(table.read()) == [(1, "a", 1), (2, "o", 1), (3, "p", 0), (None, "q", 1)]


def test_change_log_compacts_many_batches_into_few_directories(spark, folder):
    # Write batches 0 to 299 directly with PyArrow; going through Spark would take a minute.
    for batch_id in range(300):
        attempt_dir = Path(folder, f"batch={batch_id}", "attempt=a0")
        attempt_dir.mkdir(parents=True)
        row = {
            "key": pa.array([batch_id // 2], pa.int32()),
            "value": ["old"],
            "changed_in": [batch_id],
        }
        pq.write_table(pa.table(row), attempt_dir / "part.parquet")
        (attempt_dir / "_COMPLETE").touch()
    change_log = ChangeLog(spark, folder, SCHEMA, ["key"])
    change_log.upsert(make_key_value_df(spark, new=0), 305)
    for replayed_id in 7, 299, 305:
        change_log.upsert(make_key_value_df(spark, ignored=1), replayed_id)
    assert len(change_log.batches.folders()) == 5
    assert rows(change_log.read()) == [
        (0, "new", 305),
        *((n, "old", 2 * n + 1) for n in range(1, 150)),
    ]


def test_compaction_keeps_each_row_once_and_rejects_late_batches(spark, folder):
    table = AppendTable(spark, folder, SCHEMA)
    batch_ids = [0, 15, 16, 40, 5000, 9000]
    for batch_id in batch_ids:
        table.write(make_key_value_df(spark, added=batch_id), batch_id)
    expected = [(batch_id,) for batch_id in batch_ids]
    assert (
        rows(table.read(), "key")
        == rows(read_history(spark, folder, ["key"]))
        == expected
    )
    with pytest.raises(StorageError, match="too late"):
        table.write(make_key_value_df(spark, late=1), 1)


def test_committed_batch_is_not_overwritten(spark, folder):
    table = BatchTable(spark, folder, SCHEMA)
    table.write(make_key_value_df(spark, first=1), 0)
    assert (
        rows(table.write(make_key_value_df(spark, second=1), 0))
        == rows(table.read())
        == [(1, "first")]
    )


def test_failed_write_is_not_committed_and_can_be_retried(spark, folder):
    def fail_audit(_):
        raise StorageError("refused")

    table = BatchTable(spark, folder, SCHEMA)
    with pytest.raises(StorageError):
        table.write(make_key_value_df(spark, broken=1), 0, audit=fail_audit)
    assert table.last_batch() is None
    table.write(make_key_value_df(spark, good=1), 0)
    assert rows(table.read()) == [(1, "good")]


def test_read_history_raises_descriptive_errors(spark, folder):
    with pytest.raises(StorageError, match="cannot read"):
        read_history(spark, f"{folder}/absent")
    table = BatchTable(spark, folder, SCHEMA)
    table.write(make_key_value_df(spark, a=1))
    with pytest.raises(StorageError, match="several writes"):
        read_history(spark, folder, ["key"])
    with pytest.raises(StorageError, match="lacks is_fraude"):
        read_history(spark, table.folder(0), ["key", "is_fraude"])


def test_read_history_fills_missing_header_columns_with_nulls(spark, folder):
    history_df = records_to_dataframe(spark, [payment(0)], HISTORY_SCHEMA)
    history_df.drop(*HEADERS).write.parquet(f"{folder}/bare")
    assert_same_rows(read_history(spark, f"{folder}/bare"), history_df)


def stub_session(master, checkpoint_dir=None):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(recorded_dirs), None),
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = stub_session("yarn", "hdfs:///shared/")
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/fraudlens/job-")
    assert new_scratch_path(session, "job") != new_scratch_path(session, "job")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    session = stub_session("local[2]")
    assert (
        get_checkpoint_dir(session)
        == get_checkpoint_dir(session)
        == session.sparkContext.getCheckpointDir()
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session("yarn"))


def test_topic_batch_ids_are_scoped_per_producer(spark, folder):
    for msg_id, producer in enumerate(["/jobs/north", "/jobs/south", "/jobs/north"]):
        messages_df = records_to_dataframe(
            spark, [message(msg_id, None)], MESSAGE_SCHEMA
        )
        FileTopic(spark, folder, producer=producer).publish(messages_df, 0)
    assert rows(FileTopic(spark, folder).read(), "msg_id") == [(0,), (1,)]


@pytest.mark.parametrize("step, successes", [("touch", 0), ("move", 1)])
def test_publish_retry_does_not_duplicate_messages(spark, folder, step, successes):
    topic = FileTopic(spark, folder)
    original_method = getattr(HadoopFileSystem, step)
    allowed_calls = iter(range(successes))
    messages_df = records_to_dataframe(
        spark, [message(n, None) for n in range(6)], MESSAGE_SCHEMA
    ).repartition(3)

    def flaky_method(*args):
        if next(allowed_calls, None) is None:
            raise OSError("storage went away")
        original_method(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, step, flaky_method)
        topic.publish(messages_df, 0)
    assert topic.read().count() < 6
    topic.publish(messages_df, 0)
    assert rows(topic.read(), "msg_id") == [(n,) for n in range(6)]


def test_messages_round_trip_through_kafka_records(spark):
    messages = [
        message(5, b"\xff", txn_id=7, account_id=-8, pay_key="chave é"),
        message(6, None),
    ]
    messages_df = records_to_dataframe(spark, messages, MESSAGE_SCHEMA)
    kafka_metadata = {"partition": lit(3), "offset": lit(9), "timestamp": lit(ORIGIN)}
    received_df = from_kafka_records(
        to_kafka_records(messages_df).withColumns(kafka_metadata)
    )
    assert received_df.columns == MESSAGE_SCHEMA.names
    assert rows(received_df, *HEADERS, "payload") == rows(
        messages_df, *HEADERS, "payload"
    )
    assert rows(received_df, "msg_id")[0] == (3 * 2**48 + 9,)


def test_kafka_options_use_scram_auth_and_tolerate_data_loss(spark):
    # The broker, user and password are dummy test values.
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "payments", scram_options("ana", 'p"w')
    )
    options = topic.read_options("latest")
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert options["kafka.sasl.mechanism"] == "SCRAM-SHA-512"
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="ana" password="p\\"w";'
    )
    assert topic.write_options()["topic"] == "payments"
    assert "password" not in repr(topic)
