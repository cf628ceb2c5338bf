"""Tests for splitting and weighting training data."""

import math

import pytest
from pyspark.sql.functions import col, count, count_if, desc, lit

from fraudlens.ml.examples import (
    assign_folds,
    split_at_random,
    split_by_time,
    split_examples,
    usable,
    with_class_weight,
)
from fraudlens.operators.history import event_date
from fraudlens.plans.training import train_test_split
from fraudlens.schema import HISTORY_SCHEMA
from fraudlens.session import records_to_dataframe
from fraudlens.sources.catalog import Catalog
from tests.support import assert_same_rows, at, payment, rows


def assert_split_ratio(split_df, *keys):
    counts_df = split_df.groupBy(*keys).agg(
        count("*"), count_if(col("split") == "train")
    )
    for *_, total, train_count in rows(counts_df):
        assert abs(train_count - 0.7 * total) <= 3 * math.sqrt(total)


def test_usable_rows_require_finite_features_and_binary_label(spark):
    valid = [{}, {"valor_pix": -1.0}, {"hora_transacao": 99}, {"is_fraude": 1}]
    invalid = [{"valor_pix": value} for value in (math.nan, math.inf, -math.inf)]
    invalid += [{"is_fraude": label} for label in (None, 2, -1)]
    invalid += [{"hora_transacao": None}, {"score_conta_origem": None}]
    records = [
        payment(0, txn_id=txn_id, **fields)
        for txn_id, fields in enumerate(valid + invalid)
    ]
    assert rows(
        usable(records_to_dataframe(spark, records, HISTORY_SCHEMA)), "txn_id"
    ) == [*zip(range(4))]


def test_split_preserves_rows_and_ratio_per_label_and_date(spark, data_dir):
    split_df = train_test_split(spark, data_dir)
    unsplit_df = split_df.drop("split")
    assert_same_rows(
        unsplit_df,
        usable(Catalog(spark, data_dir).history()).select(*unsplit_df.columns),
    )
    for keys in ([], ["is_fraude"], [event_date()]):
        assert_split_ratio(split_df, *keys)


def test_split_depends_on_content_and_seed_but_not_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "nullif(id % 7, 0) AS a", "nullif(id % 11, 0) AS b"
    )
    baseline = rows(split_at_random(df))
    assert (
        rows(split_at_random(df.repartition(5).sortWithinPartitions(desc("b"))))
        == baseline
    )
    assert rows(split_at_random(df, seed=1)) != baseline


def test_relabelling_does_not_change_split_assignment(spark):
    before_df, after_df = (
        spark.range(3000).withColumn("is_fraude", lit(label)) for label in (0, 1)
    )
    assert rows(split_at_random(after_df), "id", "split") == rows(
        split_at_random(before_df), "id", "split"
    )


def test_heavy_duplication_does_not_skew_split_ratio(spark):
    split_df = split_at_random(
        spark.range(400_001).selectExpr("if(id < 250000, 0, id) AS a")
    )
    assert split_df.count() == 400_001
    assert_split_ratio(split_df, col("a") == 0)


def test_isolated_duplicate_group_follows_split_ratio(spark):
    df = spark.range(90_000).selectExpr("if(id < 200, 0, id) AS a")
    assert_split_ratio(split_at_random(df), col("a") == 0)


def test_heavy_duplication_does_not_reassign_other_rows(spark):
    unique_df = spark.range(1, 3000)
    duplicates_df = spark.range(5000).selectExpr("0L AS id")
    split_df = split_at_random(unique_df.union(duplicates_df))
    assert rows(split_df.filter("id > 0")) == rows(split_at_random(unique_df))
    assert_split_ratio(split_df)


def test_split_query_matches_training_split(spark, small_data_dir):
    query_df = train_test_split(spark, small_data_dir)
    training_df = split_examples(Catalog(spark, small_data_dir).history())
    assert_same_rows(query_df, training_df.select(*query_df.columns))


def test_fold_sizes_are_approximately_equal(spark):
    sizes = dict(rows(assign_folds(spark.range(9000), 3).groupBy("fold").count()))
    assert sizes == pytest.approx({0: 3000, 1: 3000, 2: 3000}, rel=0.06)


def test_class_weights_balance_training_labels(spark):
    records = [
        payment(0),
        payment(1),
        payment(2),
        payment(3, is_fraude=1),
        payment(4, is_fraude=1),
    ]
    split_df = split_by_time(
        records_to_dataframe(spark, records, HISTORY_SCHEMA), at(4)
    )
    weights = [
        weight
        for _, weight in rows(with_class_weight(split_df), "event_time", "weight")
    ]
    assert weights == [4 / 6, 4 / 6, 4 / 6, 2.0, None]
