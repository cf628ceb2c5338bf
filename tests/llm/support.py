"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa

from tests.support import rows

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa ze ña ço ßü".split()

#: Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "score key row count leader family lines dropped leaks ids id data start a.b".split()


def random_text(rng, num_words):
    """Generate a text of ``num_words`` random words."""
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def documents(spark, texts, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` pairs or from texts numbered from 0.

    Includes a null column for each of ``CONFLICTING_COLUMN_NAMES`` to expose name collisions.
    """
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        **{
            name: pa.nulls(len(pairs), pa.string()) for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(partitions)


def make_labels(spark, label_col, values):
    """Build a DataFrame of labels with ``doc_id`` numbered from 0."""
    columns = {
        "doc_id": pa.array(range(len(values)), pa.int64()),
        label_col: pa.array(values, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def edge_case_documents():
    """Return null, empty, blank, non-ASCII and very long texts, a duplicate row and a null ID."""
    rng = random.Random(0)
    duplicate_row = (-7, random_text(rng, 90))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\r "),
        (-4, "日本語 🙂 \x00 İ É x"),
        (-5, random_text(rng, 200_000)),
        (-6, "x" * 50_000),
        duplicate_row,
        duplicate_row,
        (None, random_text(rng, 30)),
    ]


def collect_by_doc_id(df, *columns):
    """Collect a dict mapping each ``doc_id`` to one column's value, or a tuple for several."""
    collected = rows(df, "doc_id", *columns)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected}


def sort_rows(tuples):
    """Sort tuples with nulls last, matching the order of ``rows``."""
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component, by brute force."""
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def run_corpus_sql(sql, data_dir):
    """Run DuckDB SQL against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in "documents", "embeddings":
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))
