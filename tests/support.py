"""Test data builders and result comparison helpers."""

import contextlib
import io
import itertools
import json
import os
from datetime import UTC, datetime, timedelta

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema

from fraudlens.ml.forest import NODE_SCHEMA, Forest
from fraudlens.ml.registry import RUN_SCHEMA, STORED_NODE_SCHEMA, Model
from fraudlens.schema import (
    COUNTER_WRITE_SCHEMA,
    FEATURES,
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    REPORT_SCHEMA,
    REQUEST_SCHEMA,
)
from fraudlens.session import records_to_dataframe
from fraudlens.sources.batch_table import BatchTable
from fraudlens.sources.topics import FileTopic, file_stream

TABLES = {
    "payment_history": HISTORY_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "api_requests": REQUEST_SCHEMA,
    "fraud_reports": REPORT_SCHEMA,
    "counter_writes": COUNTER_WRITE_SCHEMA,
    "model_runs": RUN_SCHEMA,
    "forest_nodes": STORED_NODE_SCHEMA,
}

#: Midnight, so it aligns with refresh interval, window and day boundaries.
ORIGIN = datetime(2025, 3, 17, tzinfo=UTC)
FEATURE_VALUES = dict(zip(FEATURES, [100.0, 14, 90, 1]))


def at(seconds):
    """Return the timestamp ``seconds`` after ``ORIGIN``."""
    return ORIGIN + timedelta(seconds=seconds)


def payment(second, **fields):
    """Build a payment history record."""
    return {**FEATURE_VALUES, "is_fraude": 0, "event_time": at(second), **fields}


def payload(second, **fields):
    """Build a payment message payload as JSON bytes."""
    event_time = at(second).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return json.dumps({**FEATURE_VALUES, "event_time": event_time, **fields}).encode()


def message(msg_id, content, **envelope):
    """Build a topic record with ``content`` as its payload."""
    metadata = {"topic_partition": 0, "topic_offset": msg_id, "appended_at": ORIGIN}
    return {"msg_id": msg_id, **metadata, "payload": content, **envelope}


def request(request_id, second=0, features=None, **columns):
    """Build a scoring request record."""
    body = json.dumps({**FEATURE_VALUES, **(features or {})})
    return {
        "request_id": request_id,
        "received_at": at(second),
        "body": body,
        **columns,
    }


def counter_write(write_id, second, value, key_type=1, **columns):
    """Build a record for the online store's write log."""
    key = f"feature_store:tipo_chave:{key_type}:qtd_5min"
    row = {
        "write_id": write_id,
        "written_at": at(second),
        "store_key": key,
        "store_value": value,
    }
    return {**row, **columns}


def report(report_id, txn_id, label, second):
    """Build a fraud report record."""
    return {
        "report_id": report_id,
        "txn_id": txn_id,
        "is_fraude": label,
        "reported_at": at(second),
    }


class FileStreamSource:
    """A file-based streaming source that tests can append records to."""

    def __init__(self, spark, path, schema):
        os.makedirs(path)
        self._table = BatchTable(spark, path, schema)

    def add(self, *records):
        self._table.write(
            records_to_dataframe(
                self._table.spark, records, self._table.schema
            ).coalesce(2)
        )

    def stream(self):
        return file_stream(self._table.spark, self._table.path, self._table.schema)


class FakeTopic:
    """A file-backed topic that publishes payloads with sequential message IDs."""

    def __init__(self, spark, path):
        self.topic = FileTopic(spark, path)
        self._ids = itertools.count()

    def send(self, *payloads, **envelope):
        messages = [
            message(next(self._ids), content, **envelope) for content in payloads
        ]
        self.topic.publish(
            records_to_dataframe(self.topic.spark, messages, MESSAGE_SCHEMA).coalesce(2)
        )

    def stream(self):
        return self.topic.stream()


def stump_nodes(spark, limit):
    """Build decision stump nodes that score 0.9 for amounts above ``limit`` and 0.1 otherwise."""
    nodes = [
        (0, 0, float(limit), 1, 2, 10, 10),
        (1, -1, 0, -1, -1, 9, 1),
        (2, -1, 0, -1, -1, 1, 9),
    ]
    return records_to_dataframe(
        spark, [dict(zip(NODE_SCHEMA.names, (0, *n))) for n in nodes], NODE_SCHEMA
    )


def stump_model(spark, limit=1000, version=1):
    """Build a model that classifies amounts above ``limit`` as fraud."""
    return Model(
        Row(model_version=version), Forest.from_nodes(stump_nodes(spark, limit))
    )


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC and nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def physical_plan(df):
    """Return the formatted ``explain`` output of a DataFrame."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts rows on every read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def write_tables(data_dir, **tables):
    """Write lists of records as Parquet input tables for the built-in queries."""
    for name, records in tables.items():
        table = pa.Table.from_pylist(records, to_arrow_schema(TABLES[name]))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.read_parquet(files).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual, expected = _normalize_types(actual), _normalize_types(expected)
    assert list(actual.schema) == list(expected.schema)
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    left = _sort_table(actual, float_cols)
    right = _sort_table(expected, float_cols)
    for name in actual.column_names:
        if name in float_cols:
            assert left[name].is_null().equals(right[name].is_null()), name
            pd.testing.assert_series_equal(
                left[name].to_pandas(),
                right[name].to_pandas(),
                rtol=1e-9,
                atol=1e-9,
                obj=name,
            )
        else:
            assert left[name].to_pylist() == right[name].to_pylist(), name


def _normalize_types(result):
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize(dtype):
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    return table.cast(
        pa.schema([(field.name, normalize(field.type)) for field in table.schema])
    )


def _sort_table(table, float_cols):
    sortable_cols = [
        field.name for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(sortable_cols, key=float_cols.__contains__)
    return table.sort_by([(name, "ascending") for name in sort_keys])
