"""Tests for lookups against the online counter store's write log."""

import random

import pytest

from fraudlens.operators.asof import asof_join
from fraudlens.operators.lookups import (
    find_expiry_gaps,
    find_stale_reads,
    with_lookup_status,
    with_served_count,
)
from fraudlens.operators.requests import parse_valid_requests
from fraudlens.schema import (
    COUNTER_WRITE_SCHEMA,
    INT,
    REQUEST_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from fraudlens.session import records_to_dataframe
from tests.support import at, counter_write, with_read_counter, request, rows


def tables(spark, request_seconds, writes):
    records = [
        request(request_id, second) for request_id, second in enumerate(request_seconds)
    ]
    requests = parse_valid_requests(
        records_to_dataframe(spark, records, REQUEST_SCHEMA)
    )
    return requests, records_to_dataframe(spark, writes, COUNTER_WRITE_SCHEMA)


@pytest.mark.parametrize("max_age", [None, 50, 360])
def test_asof_join_matches_brute_force(spark, max_age):
    rng = random.Random(3)

    def generate_rows(num_rows, num_keys):
        base_offsets = [0, 0, 0, 9_000, 86_400 * 2, 86_400 * 40, -86_400 * 30_000]
        return [
            (
                n,
                rng.randrange(num_keys),
                rng.choice(base_offsets) + 10 * rng.randrange(-200, 200),
            )
            for n in range(num_rows)
        ]

    def make_df(data, id_col, time_col):
        records = [
            {id_col: n, "key": key, time_col: at(second)} for n, key, second in data
        ]
        return records_to_dataframe(
            spark,
            records,
            build_schema(**{id_col: INT, "key": INT, time_col: TIMESTAMP}),
        )

    def find_expected_match(key, second):
        latest = max(
            ((time, n) for n, k, time in log if k == key and time <= second),
            default=None,
        )
        return (
            latest[1]
            if latest and (max_age is None or second - latest[0] < max_age)
            else None
        )

    probes = generate_rows(900, 4)
    log = generate_rows(250, 3)
    left = make_df(probes, "probe", "asked")
    right = make_df(log, "entry", "set")
    left, read_counter = with_read_counter(left)
    joined = asof_join(left, right, "key", "asked", "set", "entry", max_age)
    assert rows(joined, "probe", "entry") == [
        (n, find_expected_match(key, time)) for n, key, time in probes
    ]
    assert read_counter.value == len(probes)


def test_each_lookup_has_a_status(spark):
    writes = [
        counter_write(2, 0, " +12 "),
        counter_write(1, 0, "99"),
        counter_write(3, 1000, "5"),
        counter_write(4, 1010, "5.0"),
        counter_write(5, 1020, "9" * 20),
        counter_write(6, 1030, None),
        counter_write(7, -5, "7", key_type="01"),
        counter_write(8, -5, "7", store_key="FEATURE_STORE:TIPO_CHAVE:1:QTD_5MIN"),
        counter_write(9, -5, "7", store_key="feature_store:tipo_chave:1:qtd_5min\n"),
    ]
    inputs = tables(spark, [-1, 0, 359.999999, 360, 1015, 1025, 1035], writes)
    actual = rows(
        with_lookup_status(*inputs), "request_id", "write_id", "status", "recent_count"
    )
    assert [row[1:] for row in actual] == [
        (None, "missing", 0),
        (2, "live", 12),
        (2, "live", 12),
        (2, "expired", 0),
        (4, "unreadable", 0),
        (5, "unreadable", 0),
        (6, "unreadable", 0),
    ]
    served_counts = rows(with_served_count(*inputs), "request_id", "recent_count")
    assert served_counts == [(row[0], row[3]) for row in actual]


def test_expiry_gap_lasts_until_next_write_regardless_of_delay(spark):
    writes = [
        counter_write(1, 0, "1"),
        counter_write(2, 0, "x"),
        counter_write(3, 900_000, "1"),
    ]
    inputs = tables(spark, [-1, 100, 360, 500_000, 900_360], writes)
    assert rows(find_expiry_gaps(*inputs)) == [
        (2, 1, at(360), at(900_000), 2, 200.0),
        (3, 1, at(900_360), None, 1, 100.0),
    ]


def test_stale_write_is_compared_with_overwritten_value(spark):
    writes = [
        counter_write(1, 3590, "11", window_start=at(3300)),
        counter_write(2, 3610, "40", window_start=at(3000)),
        counter_write(3, 5000, "2", window_start=None),
    ]
    inputs = tables(spark, [3600, 3620, 3950, 3970, 5001], writes)
    assert rows(find_stale_reads(*inputs)) == [
        (1, 2, 40, 11, False),
        (2, 2, 40, 0, True),
    ]
