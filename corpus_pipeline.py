"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output, and null text is treated as an empty string.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from fraudlens.llm.corpus import Corpus, get_tokenizer_path
from fraudlens.llm.decontamination import drop_leaks
from fraudlens.llm.jaccard import drop_near_duplicates
from fraudlens.llm.lines import drop_repeated_lines
from fraudlens.llm.queries import SENTENCEPIECE_MODEL
from fraudlens.llm.sentence_pieces import encode_pieces
from fraudlens.llm.toxicity import fit_toxicity
from fraudlens.session import get_job_session
from fraudlens.workspace import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled corpus and drop the documents it flags."""
    corpus = Corpus(spark, sf_dir)
    return fit_toxicity(corpus.documents(), corpus.training_labels()).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Documents left empty are retained."""
    cleaned_df = drop_repeated_lines(docs, counts=False)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar documents, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return drop_leaks(docs, Corpus(spark, sf_dir).benchmark())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, SentencePiece ``ids`` and token count (``n_tokens``)."""
    encoded_df = encode_pieces(docs, get_tokenizer_path(SENTENCEPIECE_MODEL))
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into token ids.")
    parser.add_argument(
        "tables", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(get_job_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
