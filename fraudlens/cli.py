"""Command-line interface for running jobs from a scheduler or a shell."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from fraudlens.config import (
    DEFAULT_FOREST,
    DEFAULT_POLICY,
    MODEL_NAME,
    CounterPolicy,
    ForestParams,
)
from fraudlens.errors import FraudLensError
from fraudlens.jobs.counters import export_snapshot
from fraudlens.jobs.history import (
    Backfill,
    CompactHistory,
    Relabelling,
    replay_dead_letters,
)
from fraudlens.jobs.retraining import retrain, retrain_unless_worse
from fraudlens.jobs.upkeep import run_maintenance
from fraudlens.ml.registry import ModelRegistry
from fraudlens.operators.history import relabel, verdicts
from fraudlens.operators.messages import parse_accepted_payments, plausibility_checks
from fraudlens.operators.skew import lookup_side
from fraudlens.plans import named_queries
from fraudlens.schema import HEADERS, KEY_TYPE, REPORT_SCHEMA, REQUEST_SCHEMA
from fraudlens.session import get_job_session
from fraudlens.sources.counter_stores import CounterLog, CounterStore
from fraudlens.sources.history import DatePartitionedArchive, read_history
from fraudlens.sources.key_value import KeyValueStore
from fraudlens.sources.topics import (
    FileTopic,
    KafkaTopic,
    Topic,
    file_stream,
    scram_options,
)
from fraudlens.streaming.ingest import IngestJob
from fraudlens.streaming.scoring import ScoringStream


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            params_usage = "".join(
                f" [{param}]" for param in _get_timestamp_params(query)
            )
            print(f"{name}{params_usage}: {query.__doc__.splitlines()[0]}")
        return 0
    if args.command == "query":
        for name in dict(args.moment).keys() - _get_timestamp_params(
            named_queries()[args.name]
        ):
            parser.error(
                f"{args.name} takes no moment called {name}; see 'fraudlens list'"
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fraudlens").setLevel(logging.INFO)
    try:
        args.run(get_job_session(f"fraudlens {args.command}"), args)
    except FraudLensError as error:
        print(f"fraudlens: {error}", file=sys.stderr)
        return 1
    return 0


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse a topic into dead letters, history and live counters."""
    job = IngestJob(
        spark,
        args.out,
        CounterPolicy(key=args.count_by),
        checks=plausibility_checks() if args.guard else None,
        dead_letters=_get_topic(spark, args, args.dead_letter_topic),
        mirror=_get_mirror_store(args),
        by_date=args.by_date,
    )
    topic = _get_topic(spark, args, args.topic)
    messages = (
        topic.stream()
        if args.from_start
        else topic.subscribe(job.checkpoint("bookmark"))
    )
    job.run(messages, drain=args.drain, state_partitions=args.state_partitions)


def _run_retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on the history and register the next model version."""
    history = read_history(spark, args.history)
    if args.reports:
        history = relabel(history, lookup_side(verdicts(_read_reports(spark, args))))
    params = _build_forest_params(args)
    registry = ModelRegistry(spark, args.registry)
    if args.tolerated_loss is None:
        report = retrain(history, registry, params, args.model)
    else:
        report = retrain_unless_worse(
            history, registry, params, args.model, args.tolerated_loss
        )
    report.show(vertical=True, truncate=False)


def _run_maintenance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill, relabel and compact a copy of the history, then train and register a model."""
    payments = parse_accepted_payments(FileTopic(spark, args.dump).read())
    inputs = read_history(spark, args.history), payments, _read_reports(spark, args)
    registry = ModelRegistry(spark, args.registry)
    report = run_maintenance(
        *inputs, registry, args.out, _build_forest_params(args), args.model
    )
    report.orderBy("event_date", ascending=False).show(truncate=False)


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score requests streamed from a directory with the latest model."""
    model = ModelRegistry(spark, args.registry).load(args.model)
    policy = CounterPolicy(key=args.count_by, threshold=args.threshold)
    is_live = args.counter_store is not None
    if is_live:
        counters = CounterStore(spark, args.counter_store, policy)
    else:
        counters = CounterLog(spark, args.counter_log, policy)
    event_topic = _get_topic(spark, args, args.event_topic)
    job = ScoringStream(
        spark, args.out, model, counters, event_topic, wall_clock=is_live
    )
    job.run(file_stream(spark, args.requests, REQUEST_SCHEMA), drain=args.drain)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the history into date partitions and print the Parquet output path."""
    history = read_history(spark, args.history, others=True).drop("event_date")
    print(CompactHistory(spark, args.out, history.schema).rewrite(history))


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a topic dump into a copy of the history and print the output path."""
    payments = parse_accepted_payments(FileTopic(spark, args.dump).read())
    job = Backfill(spark, args.out)
    merge_stats = job.merge(read_history(spark, args.history), payments)
    merge_stats.filter("rows_inserted > 0").orderBy("event_date", KEY_TYPE).show(
        truncate=False
    )
    print(job.merged.path)


def _run_relabel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Relabel a copy of the history from fraud reports and print the Parquet output path."""
    job = Relabelling(spark, args.out)
    job.merge(read_history(spark, args.history), _read_reports(spark, args))
    print(job.copies.newest_folder())


def _run_recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover and archive dead letters rejected only for their number formatting."""
    archive = DatePartitionedArchive(spark, f"{args.out}/history")
    dead_letters = FileTopic(spark, args.dead_letters).read()
    replay_dead_letters(dead_letters, archive, f"{args.out}/dead_letters")


def _run_restore_counters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the live counters from the history, e.g. after losing the counter store."""
    history = read_history(spark, args.history)
    policy = CounterPolicy(key=args.count_by)
    export_snapshot(
        history,
        args.out,
        args.clock or datetime.now(UTC),
        policy,
        _get_mirror_store(args),
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of input tables."""
    result = named_queries()[args.name](spark, args.data, **dict(args.moment))
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _read_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(args.reports)


def _build_forest_params(args: argparse.Namespace) -> ForestParams:
    return ForestParams(
        num_trees=args.trees, max_depth=args.depth, max_fit_rows=args.max_fit_rows
    )


def _get_mirror_store(args: argparse.Namespace) -> KeyValueStore | None:
    return KeyValueStore.at(args.redis) if args.redis else None


def _get_topic(
    spark: SparkSession, args: argparse.Namespace, name: str | None
) -> Topic | None:
    if name is None:
        return None
    options = dict(args.option)
    if not args.kafka:
        return FileTopic(spark, name, options, producer=args.out)
    if args.kafka_login:
        user, _, password = args.kafka_login.read_text().strip().partition(":")
        options = {**scram_options(user, password), **options}
    return KafkaTopic(spark, args.kafka, name, options)


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_named_timestamp(text: str) -> tuple[str, datetime]:
    name, _, value = text.partition("=")
    return name, _parse_timestamp(value)


def _get_timestamp_params(query: Callable) -> list[str]:
    """Return the names of a query's ``datetime`` parameters."""
    hints = get_type_hints(query)
    return [name for name, hint in hints.items() if hint in (datetime, datetime | None)]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fraudlens", description="Fraud detection for payments."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    counter_parser = argparse.ArgumentParser(add_help=False)
    add = counter_parser.add_argument
    add(
        "--count-by",
        choices=[KEY_TYPE, *HEADERS],
        default=KEY_TYPE,
        help="the counter's key",
    )

    redis_parser = argparse.ArgumentParser(add_help=False)
    redis_parser.add_argument(
        "--redis", metavar="URL", help="also write live counters to this server"
    )

    history_parser = argparse.ArgumentParser(add_help=False)
    history_parser.add_argument(
        "--history", required=True, help="Parquet history of payments"
    )

    stream_parser = argparse.ArgumentParser(add_help=False, parents=[counter_parser])
    add = stream_parser.add_argument
    add(
        "--out",
        required=True,
        help="folder of outputs and checkpoints; reuse it to resume",
    )
    add("--drain", action="store_true", help="stop when the backlog is done")
    add("--kafka", metavar="SERVERS", help="topics are Kafka topics, not folders")
    add(
        "--kafka-login",
        metavar="FILE",
        type=Path,
        help="file holding USER:PASSWORD for SCRAM",
    )
    add(
        "--option",
        nargs=2,
        action="append",
        default=[],
        help="name and value of a topic option",
    )

    model_parser = argparse.ArgumentParser(add_help=False)
    model_parser.add_argument(
        "--registry", required=True, help="folder of the model registry"
    )
    model_parser.add_argument("--model", default=MODEL_NAME, help="name of the model")

    training_parser = argparse.ArgumentParser(
        add_help=False, parents=[history_parser, model_parser]
    )
    add = training_parser.add_argument
    add("--trees", type=int, default=DEFAULT_FOREST.num_trees)
    add("--depth", type=int, default=DEFAULT_FOREST.max_depth)
    add(
        "--max-fit-rows",
        type=int,
        default=DEFAULT_FOREST.max_fit_rows,
        help="sample to fit on",
    )

    add = add_command("ingest", _run_ingest, stream_parser, redis_parser).add_argument
    add("--topic", required=True, help="topic of payment messages")
    add(
        "--dead-letter-topic",
        help="topic for rejected messages; by default under --out",
    )
    add(
        "--from-start",
        action="store_true",
        help="also read what the topic held at first start",
    )
    add(
        "--guard",
        action="store_true",
        help="quarantine impossible amounts and future times",
    )
    add(
        "--by-date",
        action="store_true",
        help="partition the history by date, from first start",
    )
    add(
        "--state-partitions",
        type=int,
        help="partitions of the counts, fixed at first start",
    )

    add = add_command("retrain", _run_retrain, training_parser).add_argument
    add("--reports", help="Parquet fraud reports whose verdicts label the history")
    add(
        "--tolerated-loss",
        type=float,
        help="register only if PR-AUC falls by at most this much",
    )

    add = add_command("upkeep", _run_maintenance, training_parser).add_argument
    add("--dump", required=True, help="Parquet file or folder of raw messages")
    add("--reports", required=True, help="Parquet fraud reports")
    add(
        "--out",
        required=True,
        help="folder of the maintained history; reuse it every night",
    )

    score_parser = add_command("score", _run_score, stream_parser, model_parser)
    score_parser.add_argument(
        "--requests", required=True, help="Parquet file or folder of requests"
    )
    score_parser.add_argument(
        "--event-topic", help="topic for scored requests; by default under --out"
    )
    score_parser.add_argument("--threshold", type=int, default=DEFAULT_POLICY.threshold)
    add = score_parser.add_mutually_exclusive_group(required=True).add_argument
    add(
        "--counter-store",
        help="live counters of an ingest job; score on the wall clock",
    )
    add(
        "--counter-log",
        help="write log of a counter store; score at the recorded times",
    )

    add = add_command("compact", _compact, history_parser).add_argument
    add("--out", required=True, help="folder of the compact table")

    add = add_command("backfill", _run_backfill, history_parser).add_argument
    add("--dump", required=True, help="Parquet file or folder of raw messages")
    add(
        "--out",
        required=True,
        help="folder of the merged history; reuse it for further dumps",
    )

    add = add_command("relabel", _run_relabel, history_parser).add_argument
    add("--reports", required=True, help="Parquet fraud reports")
    add(
        "--out",
        required=True,
        help="folder of the copies and verdicts; reuse it for new reports",
    )

    add = add_command("recover", _run_recover).add_argument
    add(
        "--dead-letters",
        required=True,
        help="Parquet file or folder of rejected messages",
    )
    add(
        "--out",
        required=True,
        help="folder of the recovered payments and the remaining messages",
    )

    add = add_command(
        "restore-counters",
        _run_restore_counters,
        history_parser,
        counter_parser,
        redis_parser,
    ).add_argument
    add("--out", required=True, help="folder of the key-value entries")
    add(
        "--clock",
        type=_parse_timestamp,
        help="an ISO-8601 instant to use in place of now",
    )

    add = add_command("query", _run_query).add_argument
    add("name", choices=named_queries(), metavar="NAME", help="see 'fraudlens list'")
    add("--data", required=True, help="folder of the input tables")
    add(
        "--moment",
        metavar="PARAMETER=INSTANT",
        type=_parse_named_timestamp,
        action="append",
        default=[],
        help="a time that the query takes, such as test_from=2025-03-13T00:00Z",
    )
    add("--out", help="new folder for the result; by default its first rows are shown")
    return parser
