"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a directory with the following layout (all binary values are little-endian):

- ``shards/<n>.bin``: token ids only, 16-bit if the vocabulary fits and 32-bit otherwise.
  Documents are sorted by ascending ``doc_id`` within and across shards.
- ``index/<n>.mph``: the index for document ids that hash to partition ``n``. It contains the
  pilots of a minimal perfect hash function, followed by one ``RECORD_DTYPE`` record per slot.
  Each record has a fingerprint, used to reject ids that are not in the store.
- ``manifest/``: a single JSON line, written last to mark the store as complete.

Tasks read and write these files directly, so the directory must be on a file system that Arrow
can access from every executor.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from fraudlens.errors import StorageError
from fraudlens.llm.arrays import (
    build_binary_array,
    build_list_array,
    unpack_list_array,
    mix64,
    lengths_to_offsets,
    run_offsets,
)
from fraudlens.llm.memo import MEMO_CHUNK_BYTES
from fraudlens.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from fraudlens.llm.tasks import (
    Batches,
    iter_chunk_bounds,
    iter_chunks,
    map_batches,
    map_groups,
    sanitize_text,
)
from fraudlens.llm.token_ids import build_id_encoder
from fraudlens.session import records_to_dataframe
from fraudlens.sources.files import HadoopFileSystem
from fraudlens.workspace import staged

PILOT_DTYPE = np.dtype("<i4")
RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<i4"), ("shard", "<i4")]
)

_ENTRY_FIELDS = "doc_id long, shard int, offset long, n_tokens long"
_MANIFEST_FIELDS = "id_bytes int, index_parts int, shard_tokens array<long>"
_KEYS_PER_INDEX_PART = 2**20
_TOKENS_PER_READ = 2**20
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """A complete store at the URI ``folder``; ``shard_tokens`` is the token count per shard."""

    folder: str
    id_bytes: int
    index_parts: int
    shard_tokens: list[int]

    def read(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``start``, ``n_tokens`` and ``ids`` for each ``keys`` row with a stored ``doc_id``.

        ``start`` is the document's global token offset. If ``packed`` is set, ``ids`` is a binary
        column of little-endian unsigned 32-bit integers instead of an array.
        """
        shard_starts = lengths_to_offsets(self.shard_tokens)

        def read_partition(batches: Batches) -> Iterator[Sequence]:
            for batch in batches:
                for chunk_start, chunk_end in iter_chunk_bounds(
                    batch["n_tokens"].to_numpy(), _TOKENS_PER_READ
                ):
                    doc_ids, shards, shard_offsets, counts = map(
                        np.asarray, batch[chunk_start:chunk_end].columns
                    )
                    offsets = lengths_to_offsets(counts)
                    # Fetch documents that are contiguous in a shard with a single read.
                    segments = [
                        self._ids(
                            shards[start],
                            shard_offsets[start],
                            offsets[end] - offsets[start],
                        )
                        for start, end in pairwise(
                            run_offsets(shards, shard_offsets - offsets[:-1])
                        )
                    ]
                    flat_ids = np.concatenate(segments).astype("<i4")
                    ids = (
                        build_binary_array(flat_ids, 4 * offsets)
                        if packed
                        else build_list_array(flat_ids, offsets)
                    )
                    yield doc_ids, shard_starts[shards] + shard_offsets, counts, ids

        read_block = floor(col("offset") / _TOKENS_PER_READ)
        entries = self._locate(keys).repartition("shard", read_block)
        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
        return map_batches(
            entries.sortWithinPartitions("shard", "offset"), read_partition, schema
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if it is not stored.

        This point lookup takes three small reads and is intended for data loaders.
        """
        key = np.array([doc_id], "<i8")
        partition_id = (
            xxh64_intdigest(key.tobytes(), _SPARK_HASH_SEED) >> 1
        ) % self.index_parts
        with _open_reader(_index_path(self.folder, partition_id)) as file:
            num_slots = file.size() // (PILOT_DTYPE.itemsize + RECORD_DTYPE.itemsize)
            if not num_slots:
                return None
            pilot = _read_at(
                file,
                PILOT_DTYPE,
                PILOT_DTYPE.itemsize * compute_buckets(key, num_slots)[0],
                1,
            )
            slot = compute_slots(key, pilot, num_slots)[0]
            (record,) = _read_at(
                file,
                RECORD_DTYPE,
                PILOT_DTYPE.itemsize * num_slots + RECORD_DTYPE.itemsize * slot,
                1,
            )
        if record["fingerprint"] != mix64(key)[0]:
            return None
        return self._ids(record["shard"], record["offset"], record["n_tokens"])

    def _locate(self, keys: DataFrame) -> DataFrame:
        """Look up the index entries for ``keys``, loading each index partition once."""

        def lookup_partition(batches: Batches) -> Iterator[Sequence]:
            load_index = lru_cache(maxsize=1)(self._index_part)
            for batch in batches:
                doc_ids, partition_ids = map(np.asarray, batch.columns)
                for start, end in pairwise(run_offsets(partition_ids)):
                    lookup_ids, (pilots, records) = doc_ids[start:end], load_index(
                        partition_ids[start]
                    )
                    if num_slots := len(pilots):
                        candidates = records[
                            compute_slots(
                                lookup_ids,
                                pilots[compute_buckets(lookup_ids, num_slots)],
                                num_slots,
                            )
                        ]
                        is_match = candidates["fingerprint"] == mix64(lookup_ids)
                        yield lookup_ids[is_match], *(
                            candidates[name][is_match]
                            for name in ("shard", "offset", "n_tokens")
                        )

        valid_keys = keys.select(col("doc_id").cast("long")).dropna()
        partitioned_keys = valid_keys.withColumn(
            "part", _index_partition_id(self.index_parts)
        ).repartition("part")
        return map_batches(
            partitioned_keys.sortWithinPartitions("part"),
            lookup_partition,
            _ENTRY_FIELDS,
        )

    def _index_part(self, partition_id: int) -> tuple[np.ndarray, np.ndarray]:
        with _open_reader(_index_path(self.folder, partition_id)) as file:
            num_slots = file.size() // (PILOT_DTYPE.itemsize + RECORD_DTYPE.itemsize)
            pilots = _read_at(file, PILOT_DTYPE, 0, num_slots)
            return pilots, _read_at(file, RECORD_DTYPE, pilots.nbytes, num_slots)

    def _ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        with _open_reader(_shard_path(self.folder, shard)) as file:
            return _read_at(
                file, np.dtype(f"<u{self.id_bytes}"), self.id_bytes * offset, count
            )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_text_bytes: int = 128 * 2**20,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write the store to a new ``folder``.

    A null or empty text is stored as just ``end_id``. Keys must be unique, so rows with a null id
    are dropped and the rest are deduplicated by id, keeping the text that sorts first.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(docs.sparkSession)
    if fs.names(folder):
        raise StorageError(f"{folder} is not empty; a token store needs a new folder")
    for subdir in "shards", "index":
        fs.make_folder(f"{folder}/{subdir}")
    uri = fs.uri(folder)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_token_id < 2**16 else 4

    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    parallelism = spark.sparkContext.defaultParallelism
    sorted_texts = (
        texts.repartitionByRange(
            parallelism * math.ceil(total_bytes / shard_text_bytes / parallelism),
            "doc_id",
        )
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", sanitize_text())
    )
    entries = staged(_write_shards(sorted_texts, uri, tokenizer_json, end_id, id_bytes))

    shard_stats = (
        entries.groupBy("shard").agg(F.count("*"), F.sum("n_tokens")).collect()
    )
    shard_tokens = [0] * (max((shard for shard, _, _ in shard_stats), default=0) + 1)
    for shard, _, num_tokens in shard_stats:
        shard_tokens[shard] = num_tokens
    total_docs = sum(num_docs for _, num_docs, _ in shard_stats)
    index_parts = max(len(shard_tokens), math.ceil(total_docs / _KEYS_PER_INDEX_PART))
    _write_index(entries, uri, index_parts)

    manifest = asdict(TokenStore(uri, id_bytes, index_parts, shard_tokens))
    manifest_df = records_to_dataframe(
        spark, [manifest], StructType.fromDDL(_MANIFEST_FIELDS)
    )
    manifest_df.write.json(f"{folder}/manifest")
    return open_token_store(spark, folder)


def open_token_store(spark: SparkSession, folder: str) -> TokenStore:
    """Open a token store, raising ``StorageError`` if it is missing or incomplete."""
    fs = HadoopFileSystem(spark)
    if not fs.exists(f"{folder}/manifest/_SUCCESS"):
        raise StorageError(f"{folder} holds no complete token store")
    manifest = spark.read.schema(_MANIFEST_FIELDS).json(f"{folder}/manifest").first()
    return TokenStore(fs.uri(folder), **manifest.asDict())


def _write_shards(
    texts: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_bytes: int
) -> DataFrame:
    """Stream each sorted partition to its shard and return one index entry per document."""

    def write_partition(batches: Batches) -> Iterator[Sequence]:
        shard = TaskContext.get().partitionId()
        encode = build_id_encoder(tokenizer_json)
        tokens_written, previous_doc_id = 0, None
        with _open_atomic_writer(_shard_path(folder, shard)) as file:
            for chunk in iter_chunks(batches, limit=MEMO_CHUNK_BYTES):
                doc_ids = chunk["doc_id"].to_numpy()
                first_indices = run_offsets(doc_ids)[
                    int(doc_ids[0] == previous_doc_id) : -1
                ]
                ids, offsets = unpack_list_array(
                    encode(chunk["text"].take(first_indices))
                )
                file.write(np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id))
                offsets += tokens_written + np.arange(len(offsets))
                yield doc_ids[first_indices], np.full(
                    len(first_indices), shard
                ), offsets[:-1], np.diff(offsets)
                tokens_written, previous_doc_id = offsets[-1], doc_ids[-1]

    return map_batches(texts, write_partition, _ENTRY_FIELDS)


def _write_index(entries: DataFrame, folder: str, num_partitions: int) -> None:
    """Write every index partition, including empty ones."""

    def write_partitions(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Sequence]:
        for start, end in pairwise(offsets):
            partition_id = batch["part"][start].as_py()
            group = batch[start:end].drop_null()
            keys = group["doc_id"].to_numpy()
            records = np.zeros(len(group), RECORD_DTYPE)
            pilots = find_pilots(keys)
            slots = compute_slots(
                keys, pilots[compute_buckets(keys, len(keys))], len(keys)
            )
            records["fingerprint"][slots] = mix64(keys)
            for name in "shard", "offset", "n_tokens":
                records[name][slots] = group[name].to_numpy()
            with _open_atomic_writer(_index_path(folder, partition_id)) as file:
                file.write(pilots.astype(PILOT_DTYPE).tobytes() + records.tobytes())
            yield ([partition_id],)

    all_partitions = entries.sparkSession.range(num_partitions).toDF("part")
    assigned_entries = entries.withColumn("part", _index_partition_id(num_partitions))
    index_rows = assigned_entries.unionByName(all_partitions, allowMissingColumns=True)
    map_groups(index_rows, ["part"], write_partitions, "part long").count()


def _index_partition_id(num_partitions: int) -> Column:
    return shiftrightunsigned(xxhash64("doc_id"), 1) % num_partitions


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:07d}.bin"


def _index_path(folder: str, partition_id: int) -> str:
    return f"{folder}/index/{partition_id:07d}.mph"


@contextmanager
def _open_atomic_writer(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename on success, so ``uri`` never holds partial output."""
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)


def _open_reader(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _read_at(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(dtype.itemsize * int(count), int(byte_offset)), dtype
    )
