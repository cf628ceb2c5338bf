"""Tests for the quality and toxicity classifiers and their training data sampling."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

from fraudlens.llm import queries
from fraudlens.llm.corpus import Corpus
from fraudlens.llm.quality import QualityParams, fit_quality
from fraudlens.llm.samples import SampleLimits, sample_labelled_texts
from fraudlens.llm.toxicity import fit_toxicity
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_labels,
    edge_case_documents,
    random_text,
)
from tests.support import physical_plan, rows

# Made-up insults.
INSULTS = ["grobnik", "snarf", "zilk", "plonkard"]
FAST_QUALITY_PARAMS = QualityParams(steps=3_000)


def make_low_quality_text(rng):
    words = random_text(rng, 60).split()
    repetitive_text = " ".join(word for word in words[:6] for _ in range(10))
    return rng.choice([repetitive_text, " | ".join(words), "!! ".join(words).upper()])


def make_toxic_text(rng, num_prefix_words=40):
    return f"{random_text(rng, num_prefix_words)} {rng.choice(INSULTS).title()}, {random_text(rng, 9)}"


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(1)
    labels = [int(n % 3 > 0) for n in range(300)]
    docs = documents(
        spark,
        [
            random_text(rng, 60) if is_high_quality else make_low_quality_text(rng)
            for is_high_quality in labels
        ],
    )
    return fit_quality(
        docs, make_labels(spark, "quality", labels), params=FAST_QUALITY_PARAMS
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(2)
    labels = [int(n % 6 == 0) for n in range(480)]
    docs = documents(
        spark,
        [
            make_toxic_text(rng) if is_toxic else random_text(rng, 50)
            for is_toxic in labels
        ],
    )
    return fit_toxicity(docs, make_labels(spark, "toxic", labels))


def test_sample_returns_distinct_untruncated_texts_within_limits(spark):
    texts = ["same", "same", None, "unlabelled", "odd label", "x" * 999]
    docs = documents(spark, [*texts, (0, "same")])
    labels = make_labels(spark, "toxic", [0, 1, 0, None, 2, 1])

    def collect_sample(*limits):
        return rows(sample_labelled_texts(docs, labels, "toxic", SampleLimits(*limits)))

    assert collect_sample(10, 2_000) == [("", 0), ("same", 1), ("x" * 999, 1)]
    assert collect_sample(10, 500) == [("", 0), ("same", 1)]
    assert len(collect_sample(1, 2_000)) == 1


def test_sample_content_and_order_are_independent_of_partitioning(spark):
    texts = [(n, f"{n:0100d}") for n in range(60)]
    labels = make_labels(spark, "toxic", [0, 1] * 30)
    limits = SampleLimits(40, 2_550)
    single_partition_sample, repartitioned_sample = (
        sample_labelled_texts(docs, labels, "toxic", limits).collect()
        for docs in (
            documents(spark, texts, 1),
            documents(spark, texts[::-1]).repartition(7),
        )
    )
    assert (
        single_partition_sample == repartitioned_sample
        and len(single_partition_sample) == 25
    )


def test_quality_detects_unseen_low_quality_text_at_any_position(spark, quality_model):
    rng = random.Random(3)
    texts = [
        random_text(rng, 60) if n % 2 else make_low_quality_text(rng)
        for n in range(100)
    ]
    texts.append(random_text(rng, 2_000) + " | ".join(random_text(rng, 50_000).split()))
    scores = collect_by_doc_id(quality_model.score(documents(spark, texts)), "score")
    assert [scores[n] > 0.5 for n in range(101)] == [n % 2 == 1 for n in range(101)]


def test_toxicity_detects_single_insult_in_long_text_without_false_positives(
    spark, toxicity_model
):
    rng = random.Random(4)
    texts = [
        random_text(rng, 50) if n % 2 else make_toxic_text(rng) for n in range(100)
    ]
    docs = documents(
        spark, [*texts, make_toxic_text(rng, 30_000), random_text(rng, 30_000)]
    )
    scores = collect_by_doc_id(toxicity_model.score(docs), "score")
    assert [scores[n] >= 0.5 for n in range(102)] == [n % 2 == 0 for n in range(102)]
    clean_docs = toxicity_model.drop_toxic(docs)
    assert clean_docs.columns == docs.columns and rows(clean_docs) == rows(
        docs.where("doc_id % 2 = 1")
    )
    assert "Exchange" not in physical_plan(clean_docs)


def test_toxicity_detects_insults_next_to_unicode_punctuation(spark, toxicity_model):
    templates = ["ba {} de", "ba “{}” de", "ba—{}… de", "ba\xa0{}\xa0de", "ba ¡{}! de"]
    docs = documents(spark, [template.format(INSULTS[2]) for template in templates])
    (score,) = set(collect_by_doc_id(toxicity_model.score(docs), "score").values())
    assert score >= 0.5


def test_toxicity_generalizes_across_rare_inflections(spark):
    rng = random.Random(5)
    inflections = [
        INSULTS[0] + vowel + consonant for vowel in "aeiou" for consonant in "klmnrstz"
    ]
    toxic_texts = [
        f"{random_text(rng, 40)} {' '.join(rng.sample(inflections, 3))}"
        for _ in range(40)
    ]
    clean_texts = [random_text(rng, 50) for _ in range(140)]
    labels = make_labels(spark, "toxic", [1] * 20 + [0] * 100)
    model = fit_toxicity(documents(spark, toxic_texts[:20] + clean_texts[:100]), labels)
    scores = collect_by_doc_id(
        model.score(documents(spark, toxic_texts[20:] + clean_texts[100:])), "score"
    )
    flagged_ids = {n for n, score in scores.items() if score >= 0.5}
    assert flagged_ids <= set(range(20)) and len(flagged_ids) >= 18


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_edge_case_scores_depend_only_on_text(spark, request, name):
    model = request.getfixturevalue(name)
    edge_cases = edge_case_documents()
    scores = rows(model.score(documents(spark, edge_cases)))
    assert len(scores) == len(edge_cases) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[-1] == dict(scores)[-2]
    assert rows(model.score(documents(spark, edge_cases[::-1], partitions=1))) == scores
    assert model.score(documents(spark, [])).count() == 0


def test_models_return_neutral_scores_without_usable_labels(spark):
    docs = documents(spark, ["some words", None])
    empty_docs = documents(spark, [])
    neutral_quality_model = fit_quality(
        empty_docs, make_labels(spark, "quality", []), params=FAST_QUALITY_PARAMS
    )
    assert rows(neutral_quality_model.score(docs), "score") == [(0.5,), (0.5,)]
    for labels in [], [0, 0], [1, 1]:
        neutral_toxicity_model = fit_toxicity(docs, make_labels(spark, "toxic", labels))
        assert rows(neutral_toxicity_model.score(docs), "score") == [(0.0,), (0.0,)]


@pytest.mark.parametrize(
    "query, label, cutoff",
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy_on_sample_corpus(spark, data_dir, query, label, cutoff):
    scored = query(spark, data_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored.doc_id
    ]
    assert list(scored.predicted) == list(scored.score >= cutoff)
    ground_truth = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    held_out = scored[scored.held_out].merge(ground_truth)
    assert (held_out.predicted == held_out[label]).mean() >= 0.95
    training_ids = {
        n for (n,) in rows(Corpus(spark, data_dir).training_labels(), "doc_id")
    }
    assert training_ids and not training_ids & set(held_out.doc_id)
