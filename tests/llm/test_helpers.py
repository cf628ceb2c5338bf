"""Tests for the helpers shared by all corpus operators."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor, sqrt

from fraudlens.llm.arrays import unpack_binary_array
from fraudlens.llm.memo import MemoizedFunction
from fraudlens.llm.tasks import map_groups, map_texts, sum_over_tasks
from fraudlens.llm.words import normalize_words, split_on_whitespace
from fraudlens.session import overridden
from tests.llm.support import documents
from tests.support import rows

TEXTS = st.lists(st.text("aB1é日🙂\x00 \t\n,\xa0“…。", max_size=40), max_size=5)


def to_span_lists(words):
    spans = [
        words.data[s : s + n].tobytes().decode()
        for s, n in zip(words.starts, words.lengths)
    ]
    return [spans[start:end] for start, end in pairwise(words.offsets)]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_regex_and_hash_by_content(texts):
    array = pa.array(["skipped", *texts])[1:]
    words = split_on_whitespace(*unpack_binary_array(array))
    assert to_span_lists(words) == [re.findall(r"[^ \t\n]+", text) for text in texts]
    normalized = [re.findall("[ab1é日🙂]+", text.lower()) for text in texts]
    assert to_span_lists(normalize_words(array)) == normalized
    tokens = sum(to_span_lists(words), [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_memoization_computes_each_string_once_and_handles_full_cache():
    computed_keys = []

    def compute_lengths(strings):
        computed_keys.extend(strings.to_pylist())
        return pa.array([len(string) for string in strings.to_pylist()], pa.int64())

    default_cache = MemoizedFunction(compute_lengths)
    assert default_cache(pa.array([b"a", b"bb", b"a"])).to_pylist() == [1, 2, 1]
    assert default_cache(pa.array([b"ccc", b"bb"])).to_pylist() == [3, 2]
    assert computed_keys == [b"a", b"bb", b"ccc"]
    small_cache = MemoizedFunction(compute_lengths, capacity=100)
    for sizes in np.random.default_rng(0).integers(0, 30, (20, 10)).tolist():
        assert (
            small_cache(pa.array([b"x" * size for size in sizes])).to_pylist() == sizes
        )


def test_groups_are_not_split_across_arrow_batches(spark):
    def count_group_rows(batch, offsets):
        yield batch["key"].take(offsets[:-1]), np.diff(offsets)

    keyed = spark.range(400).select(floor(sqrt("id")).alias("key"))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = rows(
            map_groups(keyed, ["key"], count_group_rows, "key long, size long")
        )
    assert actual == [(key, 2 * key + 1) for key in range(20)]


def test_arrays_are_summed_over_all_tasks(spark):
    docs = documents(spark, ["a"] * 10)
    total = sum_over_tasks(
        docs, lambda batches: np.arange(9_000) * sum(map(len, batches)), 9_000
    )
    assert total.tolist() == list(range(0, 90_000, 10))


def test_map_texts_replaces_invalid_utf8(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert rows(map_texts(docs, lambda: lambda texts: [texts], "seen string")) == [
        (1, "a�b")
    ]
