"""Predefined queries that apply each corpus operator to a whole table and summarize the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from fraudlens.llm.corpus import Corpus, is_held_out, get_tokenizer_path
from fraudlens.llm.decontamination import find_leaks
from fraudlens.llm.jaccard import find_similarity_components
from fraudlens.llm.language_model import fit_language_model
from fraudlens.llm.lines import drop_repeated_lines
from fraudlens.llm.quality import fit_quality
from fraudlens.llm.sentence_pieces import encode_pieces
from fraudlens.llm.substrings import remove_repeats
from fraudlens.llm.token_store import write_token_store
from fraudlens.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from fraudlens.llm.vectors import find_near_duplicate_vectors
from fraudlens.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, using a classifier fitted without the held-out labels."""
    corpus = Corpus(spark, sf_dir)
    docs = corpus.documents()
    return _select_predictions(
        fit_quality(docs, corpus.training_labels()).score(docs), QUALITY_THRESHOLD
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and mark one per cluster to keep."""
    return find_near_duplicate_vectors(Corpus(spark, sf_dir).embeddings())


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, using dictionaries fitted without the held-out labels."""
    corpus = Corpus(spark, sf_dir)
    docs = corpus.documents()
    return _select_predictions(
        fit_toxicity(docs, corpus.training_labels()).score(docs), TOXICITY_THRESHOLD
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 on five-word shingles, and count links."""
    return find_similarity_components(
        Corpus(spark, sf_dir).documents(), count_links=True
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a new token store and read each one back through the index."""
    docs = Corpus(spark, sf_dir).documents()
    store = write_token_store(
        docs, new_scratch_path(spark, "tokens"), get_tokenizer_path(BYTE_TOKENIZER)
    )
    tokens = store.read(docs, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and minimum edit distance."""
    corpus = Corpus(spark, sf_dir)
    return find_leaks(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.edits").alias("fewest_edits"),
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicated substrings of at least 400 bytes and summarize the remaining text."""
    return remove_repeats(Corpus(spark, sf_dir).documents()).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a masked language model on the corpus, and score every document with it."""
    docs = Corpus(spark, sf_dir).documents()
    return fit_language_model(docs).score(docs)


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip every document through SentencePiece and hash the ids and the decoded text."""
    docs = Corpus(spark, sf_dir).documents()
    return encode_pieces(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in at least five documents and summarize the remaining text."""
    text_digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    deduped_docs = drop_repeated_lines(Corpus(spark, sf_dir).documents())
    return deduped_docs.select("doc_id", "n_lines", "n_dropped", text_digest)


def _select_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
