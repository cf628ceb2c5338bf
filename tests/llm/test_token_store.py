"""Tests for the token store's raw shards and index."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fraudlens.errors import StorageError
from fraudlens.llm import queries
from fraudlens.llm.corpus import get_tokenizer_path
from fraudlens.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from fraudlens.llm.token_ids import build_id_encoder
from fraudlens.llm.token_store import open_token_store, write_token_store
from tests.llm.support import documents, edge_case_documents, random_text
from tests.support import rows


def reference_token_ids(texts, tokenizer_name=queries.BYTE_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 50_000])
def test_hash_function_is_minimal_and_perfect(size):
    random_keys = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size)
    for keys in np.arange(size) - 2, random_keys:
        slots = compute_slots(
            keys, find_pilots(keys)[compute_buckets(keys, size)], size
        )
        assert sorted(slots.tolist()) == list(range(size))


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    fragments = [
        *"aZ9'.!-é×ɏ日🙂\n\t\r\x1c\x85  　à",
        *[" "] * 4,
        "'s",
        "<|endoftext|>",
    ]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(5_000)]
    encode = build_id_encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    assert encode(pa.array(texts)).to_pylist() == reference_token_ids(texts, name)


def test_store_writes_raw_ids_in_order_and_returns_only_stored_keys(spark, tmp_path):
    rng = random.Random(7)
    store_dir = str(tmp_path / "my store")
    pairs = [(rng.randrange(2**63), random_text(rng, 20)) for _ in range(300)]
    pairs += [*edge_case_documents(), (5, "the larger text"), (5, "the first")]
    docs = documents(spark, pairs)
    tokenizer_path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    write_token_store(docs, store_dir, tokenizer_path)

    keys, texts = zip(*sorted({n: text for n, text in pairs if n is not None}.items()))
    ids = [[*sequence, 0] for sequence in reference_token_ids(texts)]
    shards = sorted(Path(store_dir, "shards").iterdir())
    raw_ids = np.frombuffer(b"".join(shard.read_bytes() for shard in shards), "<u2")
    assert len(shards) > 1 and raw_ids.tolist() == [
        token for sequence in ids for token in sequence
    ]

    store = open_token_store(spark, store_dir)
    missing_keys = list(range(10, 200))
    lookup_docs = documents(spark, [(n, "") for n in [*keys, *missing_keys, None]])
    offsets = accumulate(map(len, ids), initial=0)
    assert rows(store.read(lookup_docs)) == list(zip(keys, offsets, map(len, ids), ids))
    subset_docs = documents(spark, [(n, "") for n in keys[::7] * 2])
    assert rows(store.read(subset_docs), "doc_id", "ids") == sorted(
        [*zip(keys, ids)][::7] * 2
    )
    assert [store.get(key).tolist() for key in keys] == ids
    assert all(store.get(key) is None for key in missing_keys)
    with pytest.raises(StorageError):
        write_token_store(docs, store_dir, tokenizer_path)


def test_empty_store_incomplete_store_and_ids_exceeding_uint16(spark, folder):
    docs = documents(spark, ["hello"])
    tokenizer_path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    empty_store = write_token_store(
        documents(spark, []), f"{folder}/empty", tokenizer_path
    )
    assert rows(empty_store.read(docs)) == [] and empty_store.get(0) is None
    wide_store = write_token_store(
        docs, f"{folder}/wide", tokenizer_path, end_id=70_000
    )
    assert wide_store.get(0).tolist() == [*reference_token_ids(["hello"])[0], 70_000]
    with pytest.raises(StorageError):
        open_token_store(spark, folder)


def test_query_matches_reference_library(spark, small_data_dir):
    table = (
        pq.read_table(f"{small_data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    ids = [
        np.array([*sequence, 0], "<u4")
        for sequence in reference_token_ids(table["text"])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(table["doc_id"], offsets, map(len, ids), map(zlib.crc32, ids))
    assert rows(queries.stored_tokens(spark, small_data_dir)) == list(expected)
