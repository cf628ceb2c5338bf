"""Tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

import random

import pytest
from pyspark.sql.functions import length, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fraudlens.llm.corpus import get_tokenizer_path
from fraudlens.llm.queries import SENTENCEPIECE_MODEL
from tests.llm.support import (
    documents,
    sort_rows,
    make_labels,
    edge_case_documents,
    random_text,
)
from tests.support import rows


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory and the expected output documents."""
    rng = random.Random(16)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [int(n % 8 == 0) for n in range(240)]
    texts = [random_text(rng, 80) + " you grobnik" * toxic for toxic in labels]
    expected_docs = {n: text for n, text in enumerate(texts) if not labels[n]}

    footer = random_text(rng, 40)
    item = random_text(rng, 30)
    for n in 1, 2, 3, 4, 8:
        texts[n] += f"\n{footer}"
    # Stage order matters: the last document with the footer (301) is toxic, and 302 only
    # becomes a near-duplicate of document 1 after the footer is removed from document 1.
    expected_docs[300] = f"{random_text(rng, 80)}\n{footer}"
    extra_docs = [
        (300, expected_docs[300]),
        (301, f"grobnik\n{footer}"),
        (302, f"{expected_docs[1]} again"),
    ]
    extra_docs += [(303, f"{random_text(rng, 50)} {item}"), *edge_case_documents()]

    docs = documents(spark, [*enumerate(texts), *extra_docs])
    docs.withColumn("n_chars", length("text")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_labels(spark, "toxic", labels).write.parquet(f"{corpus_dir}/labels.parquet")
    benchmark = documents(spark, [item]).selectExpr("doc_id AS item_id", "text")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return corpus_dir, {**expected_docs, **dict(edge_case_documents())}


def test_each_stage_consumes_previous_stage_output(spark, planted):
    corpus_dir, expected_docs = planted
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    ids_by_doc = {n: tokenizer.encode(text or "") for n, text in expected_docs.items()}
    expected = sort_rows(
        (n, token_ids, len(token_ids)) for n, token_ids in ids_by_doc.items()
    )
    assert rows(corpus_pipeline.run(spark, corpus_dir)) == expected


def test_n_chars_is_recomputed_after_line_dedup(spark, planted):
    docs = documents(spark, [f"own\n{'x' * 40}"] * 5).withColumn("n_chars", lit(44))
    deduplicated = corpus_pipeline.remove_repeated_lines(spark, docs, planted[0])
    assert rows(deduplicated, "doc_id", "n_chars") == [
        (0, 3),
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 44),
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows_and_preserves_schema(spark, planted, name, stage):
    docs = spark.read.parquet(f"{planted[0]}/documents.parquet").withColumn(
        "n_lines", lit("x")
    )
    result = stage(spark, docs.filter("doc_id > 999"), planted[0])
    assert result.count() == 0
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
