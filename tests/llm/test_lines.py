"""Tests for line deduplication and the sorted runs that store line hashes."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fraudlens.errors import StorageError
from fraudlens.llm import queries
from fraudlens.llm.lines import (
    LineRule,
    LineHashRunStore,
    drop_repeated_lines,
    hash_lines,
)
from fraudlens.llm.queries_sql import LINE_DEDUP_SQL
from tests.llm.support import (
    run_corpus_sql,
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, rows


def brute_force_line_dedup(pairs):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ids_by_line = defaultdict(set)
    for doc_id, text in pairs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        return len(ids_by_line[normalize(line)]) < 5 or doc_id in (
            None,
            max(ids_by_line[normalize(line)]),
        )

    for doc_id, text in pairs:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 7])
def test_boundary_values_and_edge_cases_match_brute_force(spark, batches):
    rng = random.Random(15)
    line_pool = [random_text(rng, 12) for _ in range(60)]
    texts = ["\n".join(rng.choices([*line_pool, "", "short"], k=5)) for _ in range(60)]
    texts += [f"{'é' * 39}\n{'ñ' * 40}\n{' ' * 50}\n"] * 5 + [
        "\n".join(["q" * 40] * 3)
    ] * 4
    texts += [
        f"{pad}{letter * 40}{pad}" for pad in ("", " \t\r\v\f", " ") for letter in "bB"
    ]
    texts += ["b" * 40 + "\n" + "B" * 40] * 2 + ["É" * 40] * 3 + ["é" * 40] * 3
    rng.shuffle(texts)
    pairs = [*enumerate(texts), *edge_case_documents(), *[(500, "r" * 40)] * 5]
    pairs += [(None, "ñ" * 40), (0, f"another text under one id\n{'ñ' * 40}")]
    docs = documents(spark, pairs)
    actual = drop_repeated_lines(docs, batches=batches)
    assert actual.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert rows(actual, "doc_id", "text", "n_lines", "n_dropped") == sort_rows(
        brute_force_line_dedup(pairs)
    )


def test_runs_are_sorted_and_compacted_and_add_is_idempotent(spark, folder):
    store = LineHashRunStore(
        spark, folder, LineRule(min_length=1, min_documents=2), fanout=2
    )

    def make_batch(doc_id):
        return hash_lines(documents(spark, [(doc_id, f"common\n{doc_id}")]), store.rule)

    for batch_id, doc_id in enumerate([50, 40, 30, 20, 10]):
        store.add(batch_id, make_batch(doc_id))
    store.add(4, make_batch(10))
    assert store.live_runs() == [f"{folder}/level=0/run=4", f"{folder}/level=2/run=0"]
    assert rows(store.repeated(), "keeper") == [(50,)]
    # The anti-join excludes the known duplicate line from the latest run.
    assert spark.read.parquet(store.live_runs()[0]).count() == 1
    for file in Path(store.live_runs()[1]).glob("*.parquet"):
        hashes = pq.ParquetFile(file).read()["line_hash"].to_pylist()
        assert hashes == sorted(hashes)

    store.add(5, make_batch(60))
    assert rows(store.repeated(), "keeper") == [(60,)]
    with pytest.raises(StorageError):
        store.add(9, make_batch(70))


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_repeated_lines(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.repeated_lines(spark, data_dir),
        run_corpus_sql(LINE_DEDUP_SQL, data_dir),
    )
