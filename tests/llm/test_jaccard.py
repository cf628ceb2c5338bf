"""Tests for the Jaccard similarity join on word shingles."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudlens.llm import queries, signature_tree
from fraudlens.llm.jaccard import (
    JaccardParams,
    drop_near_duplicates,
    find_similarity_components,
)
from fraudlens.llm.queries_sql import JACCARD_COMPONENTS_SQL
from fraudlens.llm.signature_tree import find_set_components
from fraudlens.llm.tasks import map_groups
from tests.llm.support import (
    run_corpus_sql,
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
    brute_force_components,
)
from tests.support import assert_same_rows, rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def expected_clusters(sets, threshold_pct=80):
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    return list(brute_force_components(range(len(sets)), edges).values())


def bitmap(tokens, width):
    return sum({1 << token % width for token in tokens})


def edge_case_texts():
    rng = random.Random(5)
    chain_words = random_text(rng, 400).split()
    passage = random_text(rng, 60)
    base = random_text(rng, 120).split()
    texts = [" ".join(chain_words[start : start + 70]) for start in range(0, 300, 6)]
    texts += [f"{passage} {random_text(rng, rng.randint(3, 16))}" for _ in range(70)]
    texts += [" ".join([*base[:n], "changed", *base[n + 1 :]]) for n in range(60)]
    texts += [" ".join(base)] * 40 + [
        random_text(rng, rng.randint(1, 40)) for _ in range(60)
    ]
    for size in 5, 10, 20, 40, 65, 80, 160:
        words = random_text(rng, size + 4).split()
        texts += [
            " ".join(words),
            " ".join(words[size // 5 :]),
            " ".join(words[: -size // 5 - 1]),
        ]
    texts += [
        "One  two\tTHREE",
        "one two three\n",
        "one two",
        "É a",
        "é a",
        "a b",
        "a b",
    ]
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1), st.integers(30, 100)
)
def test_signature_tree_is_exact_and_hashed_bitmaps_have_no_false_negatives(
    sets, threshold_pct
):
    sizes = [len(tokens) for tokens in sets]
    expected = expected_clusters(sets, threshold_pct)
    assert (
        find_set_components(
            [bitmap(s, 12) for s in sets], sizes, threshold_pct, exact=True
        )
        == expected
    )
    coarse = find_set_components(
        [bitmap(s, 5) for s in sets], sizes, threshold_pct, exact=False
    )
    assert all(coarse[member] == coarse[root] for member, root in enumerate(expected))


@pytest.mark.parametrize("own_tokens, groups", [(1, 1), (20, 256)])
def test_signature_tree_avoids_all_pairs_comparison(monkeypatch, own_tokens, groups):
    calls, may_link = [], signature_tree._may_link
    monkeypatch.setattr(
        signature_tree, "_may_link", lambda *a: calls.append(1) or may_link(*a)
    )
    sets = [
        [*range(50), *range(50 + 20 * n, 50 + 20 * n + own_tokens)] for n in range(256)
    ]
    actual = find_set_components(
        [bitmap(s, 9_999) for s in sets], [*map(len, sets)], 80, exact=True
    )
    assert len(set(actual)) == groups and len(calls) < 5 * len(sets)


@pytest.mark.parametrize(
    "params",
    [JaccardParams(), JaccardParams(counter_bits=12, crowd=2, tile_shingles=400)],
)
def test_chains_dense_clusters_and_borderline_pairs_match_brute_force(spark, params):
    texts = edge_case_texts()
    sets = [shingles(text) for text in texts]
    degrees = [sum(5 * len(a & b) >= 4 * len(a | b) for b in sets) - 1 for a in sets]
    expected = list(
        zip(range(len(sets)), map(len, sets), expected_clusters(sets), degrees)
    )
    actual = find_similarity_components(
        documents(spark, texts), params, count_links=True
    )
    assert rows(actual) == expected


def test_templated_pages_are_clustered_without_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    template_a = random_text(rng, 60)
    template_b = random_text(rng, 60)
    # Each page is similar to its template, but not to any other page.
    texts = [
        f"{template} {random_text(rng, 11)}"
        for template in (template_a, template_b) * 300
    ]
    # Add near-duplicates, and pages with just few enough unique words to meet the threshold.
    texts += [template_a, *(f"{text} too" for text in texts[1:9:2])]
    texts += [f"{template_b} {n} {random_text(rng, 6)}" for n in range(4)]
    input_row_counts = []

    def map_groups_spy(df, *args):
        input_row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr("fraudlens.llm.jaccard.map_groups", map_groups_spy)
    actual = find_similarity_components(
        documents(spark, texts), JaccardParams(tile_shingles=800)
    )
    expected = expected_clusters([shingles(text) for text in texts])
    assert rows(actual, "doc_id", "component_id") == list(enumerate(expected))
    assert len(set(expected)) == 302 and max(input_row_counts) < 8 * len(texts)


def test_edge_cases_are_singletons_and_dedup_keeps_one_row_per_component(spark):
    edge_cases = edge_case_documents()
    copies = [(1, edge_cases[4][1] + " and more"), (2, edge_cases[-1][1]), (3, None)]
    docs = documents(spark, edge_cases + copies)
    expected = [
        (n, len(shingles(text)), -5 if n == 1 else n) for n, text in edge_cases + copies
    ]
    assert rows(find_similarity_components(docs)) == sort_rows(expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == sort_rows({*edge_cases, *copies[1:]})


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []


def test_query_counts_direct_links_per_document(spark, folder):
    words = [f"word{n}" for n in range(16)]
    chain = [" ".join(words[start : start + 14]) for start in range(3)]
    docs = documents(spark, [*chain, chain[0], "all alone", None])
    docs.select("doc_id", "text").write.parquet(f"{folder}/documents.parquet")
    actual = rows(
        queries.similar_documents(spark, folder), "doc_id", "component_id", "n_links"
    )
    assert actual == [(0, 0, 2), (1, 0, 3), (2, 0, 1), (3, 0, 2), (4, 4, 0), (5, 5, 0)]


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.similar_documents(spark, data_dir)
    assert_same_rows(actual, run_corpus_sql(JACCARD_COMPONENTS_SQL, data_dir))
