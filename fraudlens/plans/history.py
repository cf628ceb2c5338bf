"""Queries that profile, backfill and label the payment history."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.jobs.history import Backfill, CompactHistory, Relabelling
from fraudlens.operators.history import (
    daily_totals,
    quality_profile,
    verdict_delays,
    verdicts,
)
from fraudlens.operators.messages import parse_accepted_payments
from fraudlens.operators.requests import parse_valid_requests
from fraudlens.schema import EVENT_TIME, LABEL
from fraudlens.sources.catalog import Catalog
from fraudlens.streaming.matching import LabelJoin
from fraudlens.workspace import new_scratch_path


def history_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of rows usable for training and of excluded rows by reason."""
    return quality_profile(Catalog(spark, data_dir).history())


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history into a date-partitioned table and return daily totals."""
    table = CompactHistory(spark, new_scratch_path(spark, "compact_history"))
    table.rewrite(Catalog(spark, data_dir).history())
    return daily_totals(table.read())


def history_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a topic dump into a copy of the history, inserting only new payments."""
    catalog = Catalog(spark, data_dir)
    backfill = Backfill(spark, new_scratch_path(spark, "backfill"))
    return backfill.merge(
        catalog.history(), parse_accepted_payments(catalog.messages())
    )


def label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the history with labels updated from later fraud verdicts."""
    catalog = Catalog(spark, data_dir)
    job = Relabelling(spark, new_scratch_path(spark, "relabelled"))
    relabelled = job.merge(catalog.history(), catalog.reports())
    return relabelled.select("txn_id", EVENT_TIME, "old_label", LABEL, "report_id")


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label delay in days to show how complete recent labels are."""
    catalog = Catalog(spark, data_dir)
    return verdict_delays(catalog.history(), verdicts(catalog.reports()))


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and fraud report streams to produce labelled training examples."""
    catalog = Catalog(spark, data_dir)
    job = LabelJoin(spark, new_scratch_path(spark, "label_join"))
    job.run(
        parse_valid_requests(catalog.request_stream()),
        catalog.report_stream(),
        drain=True,
    )
    return job.examples()
