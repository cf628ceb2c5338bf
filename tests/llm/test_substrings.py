"""Tests for Burrows-Wheeler transform merging and substring deduplication."""

import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.llm import queries
from fraudlens.llm.arrays import unpack_binary_array
from fraudlens.llm.bwt import merge, encode_symbols, transform
from fraudlens.llm.substrings import RepeatParams, remove_repeats
from tests.llm.support import documents, sort_rows, edge_case_documents, random_text
from tests.support import rows


def brute_force_substring_dedup(pairs, min_len):
    """Return the ID, byte length, removed span starts and ends, and retained bytes of each row."""
    texts = [(text or "").encode() for _, text in pairs]
    counts = Counter(
        text[n : n + min_len] for text in texts for n in range(len(text) - min_len + 1)
    )
    results = []
    for (doc_id, _), text in zip(pairs, texts):
        drop_mask = bytearray(len(text))
        for start in range(len(text) - min_len + 1):
            if counts[text[start : start + min_len]] > 1:
                drop_mask[start : start + min_len] = b"\1" * min_len
        runs = [
            list(run)
            for drop, run in groupby(range(len(text)), drop_mask.__getitem__)
            if drop
        ]
        retained = bytes(byte for byte, drop in zip(text, drop_mask) if not drop)
        results.append(
            (
                doc_id,
                len(text),
                [r[0] for r in runs],
                [r[-1] + 1 for r in runs],
                retained,
            )
        )
    return sort_rows(results)


def run_substring_dedup(spark, pairs, params):
    deduplicated = remove_repeats(documents(spark, pairs), params)
    return rows(deduplicated, "doc_id", "n_bytes", "spans.start", "spans.end", "kept")


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("\x00aé", max_size=30), min_size=1, max_size=6), st.integers(1, 70)
)
def test_merging_shards_equals_sorting_all_suffixes(texts, depth):
    symbols, offsets = encode_symbols(*unpack_binary_array(pa.array(texts + texts[:2])))
    suffixes = [
        [*symbols[pos : end - 1].tolist(), end - len(symbols)]
        for start, end in pairwise(offsets)
        for pos in range(start, end)
    ]
    suffix_array = sorted(range(len(symbols)), key=suffixes.__getitem__)
    lcp = [
        0,
        *(
            len(commonprefix([suffixes[a], suffixes[b]]))
            for a, b in pairwise(suffix_array)
        ),
    ]
    boundaries = [*offsets[:-1:2], offsets[-1]]
    shards = [
        transform(symbols[start:end], start) for start, end in pairwise(boundaries)
    ]

    unsharded = transform(symbols)
    merged, _ = merge([merge(shards[:-1] or shards, 99)[0], *shards[1:][-1:]], 99)
    assert merged.positions.tolist() == unsharded.positions.tolist() == suffix_array
    assert merged.preceding.tolist() == unsharded.preceding.tolist()
    assert merge(shards, depth)[1].tolist() == [min(length, depth) for length in lcp]


@pytest.mark.parametrize(
    "params", [RepeatParams(50), RepeatParams(50, crowd_bytes=300)]
)
def test_frequent_substrings_overlaps_and_edge_cases_match_brute_force(spark, params):
    rng = random.Random(10)
    passage = random_text(rng, 12)
    digits = "".join(rng.choices("0123456789", k=300))
    texts = [
        f"{random_text(rng, 15)} {passage} {random_text(rng, 15)}" for _ in range(150)
    ]
    texts += [
        f"<{digits[:50]}>",
        f"[{digits[:50]}]",
        f"<{digits[60:109]}>",
        f"[{digits[60:109]}]",
    ]
    texts += [
        digits[120:150],
        digits[150:180],
        digits[120:180],
        f"{digits[200:]}-{digits[200:]}",
    ]
    texts += ["y" * 50, "z" * 51, "abc" * 40, f"ñ{digits[:55]}ñ", f"ı{digits[:55]}ç"]
    texts += ["".join(rng.choices("ab", [15, 1], k=200)) for _ in range(20)]
    pairs = [
        *enumerate(texts),
        *edge_case_documents(),
        (0, f"another text under one id {passage}"),
    ]
    assert run_substring_dedup(spark, pairs, params) == brute_force_substring_dedup(
        pairs, 50
    )


def test_empty_input_and_small_window_size(spark):
    assert run_substring_dedup(spark, [], RepeatParams()) == []
    pairs = list(enumerate(["banana", "bandana", "x"]))
    assert run_substring_dedup(
        spark, pairs, RepeatParams(3)
    ) == brute_force_substring_dedup(pairs, 3)


def test_query_matches_brute_force(spark, small_data_dir):
    table = pq.read_table(f"{small_data_dir}/documents.parquet").to_pydict()
    pairs = list(zip(table["doc_id"], table["text"]))
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(starts),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, starts, _, retained in brute_force_substring_dedup(pairs, 400)
    ]
    assert rows(queries.repeated_substrings(spark, small_data_dir)) == expected
