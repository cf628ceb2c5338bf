"""Tests comparing SentencePiece encoding and decoding with the reference library."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from fraudlens.llm import queries
from fraudlens.llm.corpus import get_tokenizer_path
from fraudlens.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tests.llm.support import documents, sort_rows, edge_case_documents
from tests.support import rows


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def test_encoder_matches_reference_library(model_path, library):
    rng = random.Random(13)
    pieces = library.id_to_piece(list(range(library.get_piece_size())))
    texts = ["".join(rng.choices(pieces, k=rng.randrange(6))) for _ in range(10_000)]
    for alphabet in "ab", "  ▁a\n", "=-*. ", "é\x00\t日🙂\U0010fffd�":
        texts += [
            "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(1_000)
        ]
    texts += [symbol * count + "a" for symbol in " =a" for count in range(70)]
    encoder = PieceEncoder(Path(model_path).read_bytes())
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoder_matches_reference_library_on_arbitrary_ids(model_path, library):
    rng = random.Random(14)
    edge_case_ids = [
        0,
        1,
        2,
        *library.piece_to_id(["▁", "▁▁", "<0x20>", "<0xC3>", "<0xA9>", "▁a"]),
    ]
    sequences = [
        rng.choices(id_pool, k=rng.randrange(1, 8))
        for id_pool in (edge_case_ids, range(300), range(library.get_piece_size()))
        for _ in range(2_000)
    ]
    decoder = PieceDecoder(Path(model_path).read_bytes())
    assert decoder.decode(pa.array(sequences)) == library.decode(sequences)


def test_edge_cases_round_trip(spark, model_path, library):
    edge_cases = edge_case_documents()
    encoded = encode_pieces(documents(spark, edge_cases), model_path)
    assert rows(encoded) == sort_rows(
        (n, library.encode(text or "")) for n, text in edge_cases
    )
    assert rows(decode_pieces(encoded, model_path)) == sort_rows(
        (n, text or "") for n, text in edge_cases
    )
    assert (
        rows(decode_pieces(encode_pieces(documents(spark, []), model_path), model_path))
        == []
    )


def test_null_and_out_of_range_ids_are_skipped(spark, model_path, library):
    (token_id,) = library.encode("the")
    encoded = spark.sql(
        f"VALUES (1L, NULL), (2L, array(-5, NULL, {token_id}, 99999)) AS t(doc_id, ids)"
    )
    assert rows(decode_pieces(encoded, model_path)) == [(1, ""), (2, "the")]


def test_query_matches_reference_library(spark, data_dir, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in zip(table["doc_id"], library.encode(table["text"]))
    ]
    assert rows(queries.piece_round_trip(spark, data_dir)) == sorted(expected)
