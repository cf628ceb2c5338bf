"""Tests for detecting benchmark contamination in documents."""

import random
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.llm import queries
from fraudlens.llm.decontamination import ItemIndex, LeakParams, drop_leaks, find_leaks
from fraudlens.llm.edit_distance import fewest_edits
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
)
from tests.support import rows


def make_item_table(pairs):
    schema = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, pair)) for pair in pairs], schema
    )


def add_typos(rng, text, max_edits):
    """Return a copy of ``text`` with up to ``max_edits`` random single-character edits."""
    for _ in range(max_edits):
        pos = rng.randrange(1, len(text) - 1)
        if text[pos - 1 : pos + 2].isalpha() and text[pos].isascii():
            text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=90))
def test_substring_edit_distance_matches_dynamic_programming(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev, row = row, [row[0] + 1]
        for j, text_char in enumerate(text):
            row.append(
                min(prev[j] + (pattern_char != text_char), prev[j + 1] + 1, row[-1] + 1)
            )
    assert fewest_edits(pattern.encode(), text.encode()) == min(row)


def test_index_has_high_recall_and_no_false_positives():
    rng = random.Random(8)
    items = [random_text(rng, rng.randint(5, 50)) for _ in range(12)]
    texts = []
    for item in items * 15:
        copy = add_typos(rng, item, rng.randint(0, len(item) // 4))
        texts.append(
            f"{random_text(rng, rng.randint(1, 9))} {copy} {random_text(rng, 3)}"
        )
    expected = {
        (row, item_id, edits)
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := fewest_edits(item.encode(), text.encode()))
        <= len(item.encode()) // 10
    }
    index = ItemIndex(make_item_table(enumerate(items)), LeakParams())
    leaks_by_text = index.leaks(pa.array(texts))
    actual = {(row, *leak) for row, leaks in enumerate(leaks_by_text) for leak in leaks}
    assert 100 < len(expected) < len(texts)
    assert (
        actual <= expected
        and len(actual) >= 0.95 * len(expected)
        and index.recall >= 0.995
    )


def test_short_items_have_high_recall_among_many_long_items():
    rng = random.Random(10)
    texts = [
        random_text(rng, 120).encode("ascii", "ignore").decode() for _ in range(300)
    ]
    items = [
        " ".join(text[: 70 if n < 3 else None].split()) for n, text in enumerate(texts)
    ]
    # Corrupt each copy with the maximum number of edits allowed.
    copies = []
    for item in items[:3] * 300:
        deleted_positions = rng.sample(range(len(item)), len(item) // 10)
        copy = "".join(
            char for pos, char in enumerate(item) if pos not in deleted_positions
        )
        copies.append(" ".join(copy.split()))
    expected = {
        (row, row % 3)
        for row, (item, copy) in enumerate(zip(items[:3] * 300, copies))
        if fewest_edits(item.encode(), copy.encode()) <= len(item) // 10
    }
    leaks_by_text = ItemIndex(make_item_table(enumerate(items)), LeakParams()).leaks(
        pa.array(copies)
    )
    actual = {
        (row, item_id)
        for row, leaks in enumerate(leaks_by_text)
        for item_id, _ in leaks
    }
    assert (
        len(expected) > 700
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )


@pytest.mark.parametrize(
    "alphabet, length",
    [(range(0x4E00, 0x5600), 8), (range(0x0E01, 0x0E2F), 40), (b"acgt", 120)],
    ids=["chinese", "thai", "genes"],
)
def test_finds_items_in_text_without_spaces(alphabet, length):
    rng = random.Random(11)

    def rand_str(size):
        return "".join(map(chr, rng.choices(alphabet, k=size)))

    items = [rand_str(length) for _ in range(40)]
    index = ItemIndex(make_item_table(enumerate(items)), LeakParams())
    verbatim = pa.array(
        [rand_str(1 + n) + item + rand_str(n) for n, item in enumerate(items)]
    )
    assert index.leaks(verbatim) == [[(n, 0)] for n in range(40)]
    # Corrupt each copy by inserting one character.
    edited = [
        f"{rand_str(9)}{item[: length // 2]}q{item[length // 2 :]}{rand_str(9)}"
        for item in items
    ]
    assert (
        sum(leaks == [(n, 1)] for n, leaks in enumerate(index.leaks(pa.array(edited))))
        >= 36
    )
    assert not any(index.leaks(pa.array([rand_str(500) for _ in range(40)])))


def test_memory_is_bounded_with_shared_prefix_and_periodic_item():
    rng = random.Random(12)
    phrase = "which of the following statements is true of"
    items = [f"{phrase} {random_text(rng, 30)}" for _ in range(1_000)]
    items.append(random_text(rng, 40) + " 0" * 100)
    texts = [
        f"{random_text(rng, 50)} {phrase} {random_text(rng, 50)}" for _ in range(100)
    ]
    texts += [f"{phrase} {items[7]}", "0 " * 30_000 + items[-1]]
    index = ItemIndex(make_item_table(enumerate(items)), LeakParams())
    tracemalloc.start()
    try:
        actual, (_, peak_bytes) = (
            index.leaks(pa.array(texts)),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert actual == [[]] * 100 + [[(7, 0)], [(1_000, 0)]]
    assert peak_bytes < 64 * 2**20


def test_very_short_items_match_whole_words_only():
    index = ItemIndex(
        make_item_table(enumerate(["Cat", "hello world", "東京", "?!"])), LeakParams()
    )
    # Synthetic texts; the typos are intentional.
    expected = {
        "a CAT.": [(0, 0)],
        "": [],
        "cats scat othello worldwide?!": [],
        "hello": [],
        "world": [],
        "hello wurld and Hello, world!": [(1, 0)],
        "say helloworld": [(1, 1)],
        "私は東京のcatです": [(0, 0), (2, 0)],
    }
    assert [sorted(leaks) for leaks in index.leaks(pa.array([*expected]))] == [
        *expected.values()
    ]


@pytest.mark.parametrize("edit_share", [0.1, 0.25])
def test_very_short_items_match_brute_force(edit_share):
    rng = random.Random(14)

    def random_words(count):
        return ["".join(rng.choices("ab", k=rng.randint(1, 3))) for _ in range(count)]

    def edit_distance(source, target):
        row = list(range(len(target) + 1))
        for source_char in source:
            prev, row = row, [row[0] + 1]
            for j, target_char in enumerate(target):
                row.append(
                    min(
                        prev[j] + (source_char != target_char),
                        prev[j + 1] + 1,
                        row[-1] + 1,
                    )
                )
        return row[-1]

    items = [" ".join(random_words(1 + n % 4)) for n in range(24)]
    texts = [random_words(7) for _ in range(40)]
    spans_by_text = [
        [" ".join(text[a:b]) for b in range(8) for a in range(b)] for text in texts
    ]
    expected = {
        (row, item_id, edits)
        for row, spans in enumerate(spans_by_text)
        for item_id, item in enumerate(items)
        if (edits := min(edit_distance(item, span) for span in spans))
        <= len(item) * edit_share
    }
    index = ItemIndex(
        make_item_table(enumerate(items)), LeakParams(edit_share=edit_share)
    )
    leaks_by_text = index.leaks(pa.array([" ".join(text) for text in texts]))
    assert {
        (row, *leak) for row, leaks in enumerate(leaks_by_text) for leak in leaks
    } == expected
    assert {0, 1} <= {edits for _, _, edits in expected}


def test_recall_below_target_is_logged(caplog):
    items = make_item_table([(0, random_text(random.Random(13), 12))])
    assert ItemIndex(items, LeakParams(max_repetitions=1)).recall < 0.995
    assert "find only" in caplog.text


def test_edge_cases_with_multi_block_benchmark(spark):
    rng = random.Random(9)
    first, second, null_id_text = (
        random_text(rng, 30).replace("ß", "s") for _ in range(3)
    )
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, null_id_text),
        (3, None),
        (4, ""),
        (5, "ba"),
    ]
    benchmark = spark.createDataFrame(make_item_table(items))
    clean = [
        *edge_case_documents(),
        (0, first[: len(first) // 2]),
        (1, first[len(first) // 2 :]),
    ]
    contaminated = [
        (2, f"{random_text(rng, 100_000)} {first}"),
        (3, second.upper().replace(" ", ",\n ") + f" glued{first}on"),
        (4, null_id_text),
    ]
    docs = documents(spark, clean + contaminated)
    params = LeakParams(block_bytes=300)
    actual = find_leaks(docs, benchmark, params)
    assert actual.count() == len(clean + contaminated)
    short_item_docs = [
        (n, text) for n, text in clean + contaminated if "ba" in (text or "").split()
    ]
    short_item_docs += [contaminated[1]] * (
        "ba" in second.split() and contaminated[1] not in short_item_docs
    )
    short_item_matches = actual.filter("array_contains(leaks.item_id, 5)")
    assert rows(short_item_matches, "doc_id") == sort_rows(
        (n,) for n, _ in short_item_docs
    )
    actual = actual.selectExpr(
        "doc_id", "filter(leaks, leak -> NOT leak.item_id <=> 5) AS leaks"
    )
    assert collect_by_doc_id(
        actual.filter("size(leaks) > 0"), "leaks.item_id", "leaks.edits"
    ) == {
        2: ([1], [0]),
        3: ([1, 2], [0, 0]),
        4: ([None], [0]),
    }
    filtered = drop_leaks(docs, benchmark, params)
    assert rows(filtered, "doc_id", "text") == sort_rows(
        row for row in clean if row not in short_item_docs
    )
    filtered = drop_leaks(docs, benchmark.filter("NOT item_id <=> 5"), params)
    assert filtered.columns == docs.columns and rows(
        filtered, "doc_id", "text"
    ) == sort_rows(clean)
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(clean + contaminated)
    assert find_leaks(documents(spark, []), benchmark).count() == 0


def test_query_finds_all_exact_matches_in_sample_corpus(spark, data_dir):
    items = pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    actual = collect_by_doc_id(
        queries.benchmark_leaks(spark, data_dir),
        "contaminated",
        "items",
        "fewest_edits",
    )
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        verbatim = {
            str(item["item_id"]) for item in items if item["text"] in doc["text"]
        }
        contaminated, item_ids, edits = actual[doc["doc_id"]]
        assert verbatim <= set(item_ids.split(",")) and contaminated == bool(
            verbatim or edits
        )
    assert any(contaminated for contaminated, _, _ in actual.values())
