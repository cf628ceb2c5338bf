"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Sets are compared with signature trees in two passes, each of which emits one edge per document
rather than one per pair:

1. Prefix filtering: similar sets must share one of their rarest shingles. Documents that do are
   grouped into a *block*, where a tree of short hashed bitmaps prunes most pairs. Each resulting
   connected component is a *candidate group* (the ``family`` column).
2. Verification: shingles are shuffled only for members of candidate groups. A tree of exact bitmaps
   splits each group into its true components. Large groups are partitioned into *tiles*, and a
   task holds two tiles at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fraudlens.llm.arrays import (
    unpack_binary_array,
    unpack_list_array,
    mix64,
    run_offsets,
)
from fraudlens.llm.signature_tree import find_set_components, iter_similar_pairs
from fraudlens.llm.tasks import map_groups, map_texts, sum_over_tasks, sanitize_text
from fraudlens.llm.words import ascii_lower, split_on_whitespace
from fraudlens.operators.components import (
    find_component_roots,
    replace_with_roots,
    rank,
)
from fraudlens.operators.skew import lookup_side
from fraudlens.workspace import staged

_EDGE_FIELDS = "a long, b long"
_MAX_DOCUMENTS_PER_TILE = 512
# A set's prefix is extended beyond the minimum by one shingle per this many shingles in the set.
_SPARE_INTERVAL = 40


@dataclass(frozen=True)
class JaccardParams:
    """Join settings: ``percent`` is the Jaccard threshold and ``words`` the shingle length.

    The other fields affect performance but never the result. Shingle frequencies are estimated with
    ``2 ** counter_bits`` hashed counters, and a shingle more than ``crowd`` above their noise floor
    is too frequent to be a blocking key. A tile holds about ``tile_shingles`` shingles.
    """

    words: int = 5
    percent: int = 80
    counter_bits: int = 20
    crowd: int = 32
    tile_shingles: int = 2**18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )


DEFAULT_JACCARD_PARAMS = JaccardParams()


def find_similarity_components(
    docs: DataFrame,
    params: JaccardParams = DEFAULT_JACCARD_PARAMS,
    count_links: bool = False,
) -> DataFrame:
    """Return the ``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text with fewer words than a
    shingle has one shingle; a null or blank text has none and matches nothing.
    ``component_id`` is the smallest id in the connected component. Rows with the same id form one
    document with the edges of all its texts. A row with a null id matches nothing, and its
    component is null.

    ``count_links`` adds ``n_links``, the number of other rows directly similar to a document.
    Unlike finding the components, this is quadratic in the number of distinct texts per component.
    """
    signatures = staged(
        _build_signatures(docs, _estimate_frequency_levels(docs, params), params)
    )
    signatures_with_id = signatures.filter(isnotnull("doc_id"))
    blocking_edges = _find_blocking_edges(signatures_with_id, params)
    sets = staged(
        _build_candidate_group_sets(docs, signatures_with_id, blocking_edges, params)
    )
    roots = _find_exact_components(
        sets, _find_probe_ids(signatures_with_id, blocking_edges, params), params
    )
    min_ids = roots.groupBy("leader").agg(
        least(F.min("node"), "leader").alias("smallest")
    )
    nodes = signatures.select("doc_id", "n_shingles", col("doc_id").alias("leader"))
    components = (
        replace_with_roots(nodes, "leader", roots)
        .join(lookup_side(min_ids), "leader", "left")
        .select(
            "doc_id", "n_shingles", coalesce("smallest", "leader").alias("component_id")
        )
    )
    if not count_links:
        return components
    link_counts = lookup_side(_count_links(sets, roots, params))
    return components.join(link_counts, "doc_id", "left").fillna(0, "n_links")


def drop_near_duplicates(
    docs: DataFrame, params: JaccardParams = DEFAULT_JACCARD_PARAMS
) -> DataFrame:
    """Keep the document with the smallest id in each component, with its columns unchanged.

    If several rows have that id, keep the one whose text sorts first. Rows with a null id are kept.
    """
    duplicate_ids = lookup_side(
        find_similarity_components(docs, params)
        .groupBy(col("doc_id").alias("id"), "component_id")
        .count()
        .filter((col("count") > 1) | (col("id") != col("component_id")))
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    join_condition = col("doc_id") == col("id")
    deduplicated = (
        rows.join(
            duplicate_ids.filter(col("id") == col("component_id")),
            join_condition,
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(min_by("row", sanitize_text("row.text")).alias("row"))
    )
    return (
        rows.join(duplicate_ids, join_condition, "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def iter_shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit shingle hashes of each text, in ascending order."""
    data, offsets = unpack_binary_array(texts)
    words = split_on_whitespace(ascii_lower(data), offsets)
    ngram_hashes = [words.hashes()]
    for word_offset in range(1, words_per_shingle):
        ngram_hashes.append(
            mix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][word_offset:]
        )
    for start, end in pairwise(words.offsets.tolist()):
        extra_words = min(max(end - start, 1), words_per_shingle) - 1
        hashes = np.sort(
            ngram_hashes[extra_words][start : end - extra_words].view(np.int64)
        )
        yield hashes[run_offsets(hashes)[:-1]]


def _estimate_frequency_levels(docs: DataFrame, params: JaccardParams) -> np.ndarray:
    """Return a log-scale frequency level for each hash bucket, or 0 if its shingles are rare."""
    num_buckets = 2**params.counter_bits

    def count_shingles(chunks: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(num_buckets, np.int64)
        for texts in chunks:
            np.add.at(
                counts,
                np.concatenate([*iter_shingle_sets(texts, params.words)])
                & num_buckets - 1,
                1,
            )
        return counts

    counts = sum_over_tasks(docs, count_shingles, num_buckets)
    noise_floor = np.median(counts)
    excess = (counts - noise_floor) / (params.crowd + 4 * noise_floor**0.5)
    return np.ceil(np.log2(np.maximum(excess, 1))).astype(np.uint8)


def _build_signatures(
    docs: DataFrame, frequency_levels: np.ndarray, params: JaccardParams
) -> DataFrame:
    """Build each shingle set's signature: its size, a hashed bitmap and its prefix shingles.

    With all sets in one global order, rarest first, the first shingle two similar sets share is
    preceded in each by no more shingles than the threshold allows to go unmatched. Each extra
    prefix shingle guarantees one more match, so a set with fewer than ``needed`` matches
    among its rare shingles is a false positive.
    """

    def build_signature(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        bits = np.zeros(8 << size.bit_length() >> 1, bool)
        bits[shingles & len(bits) - 1] = True
        levels = frequency_levels[shingles & len(frequency_levels) - 1]
        min_prefix_len = size * (100 - params.percent) // 100 + 1
        prefix = np.argsort(levels, kind="stable")[
            : min_prefix_len + size // _SPARE_INTERVAL
        ]
        num_rare = np.count_nonzero(levels[prefix] == 0)
        min_matches = (
            1
            + size * params.percent // 100 // _SPARE_INTERVAL
            - (len(prefix) - num_rare)
        )
        bitmap = np.packbits(bits, bitorder="little").tobytes()
        return (
            size,
            bitmap,
            min_matches,
            shingles[prefix[:num_rare]],
            shingles[prefix[num_rare:min_prefix_len]],
        )

    def build_signature_columns(texts: pa.Array) -> Sequence:
        return list(zip(*map(build_signature, iter_shingle_sets(texts, params.words))))

    schema = "n_shingles long, bitmap binary, needed long, rare array<long>, common array<long>"
    return map_texts(docs, lambda: build_signature_columns, schema)


def _find_blocking_edges(signatures: DataFrame, params: JaccardParams) -> DataFrame:
    """Return edges connecting all similar documents that share a rare shingle.

    The result may include a few false positives.
    """
    # Two sets are compared in the size class of the smaller one.
    size = col("n_shingles")
    size_classes = sequence(
        floor(log2(ceil(size * params.percent / 100))), floor(log2(size))
    )
    # Shingles with the same minimum doc_id share a block, so near-duplicates are compared once
    # rather than once per shingle.
    shingle_window = Window.partitionBy("shingle", "size_class")
    block_key = xxhash64(F.min("doc_id").over(shingle_window), "size_class")
    blocks = (
        signatures.select("doc_id", "n_shingles", explode("rare").alias("shingle"))
        .withColumn("shared", count("*").over(Window.partitionBy("shingle")) > 1)
        .filter("shared")
        .withColumn("size_class", explode(size_classes))
        .withColumns(
            {"block": block_key, "shared": count("*").over(shingle_window) > 1}
        )
        .filter("shared")
        .groupBy("doc_id")
        .agg(count("*").alias("matches"), collect_set("block").alias("blocks"))
        .join(signatures, "doc_id")
        .filter(col("matches") >= col("needed"))
        .select(explode("blocks").alias("block"), "doc_id", "n_shingles", "bitmap")
    )

    def build_edges(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Sequence]:
        bitmaps = batch["bitmap"].to_pylist()
        sizes = batch["n_shingles"].to_pylist()
        root_indices = []
        for start, end in pairwise(offsets.tolist()):
            local_roots = find_set_components(
                _fold_bitmaps(bitmaps[start:end]),
                sizes[start:end],
                params.percent,
                exact=False,
            )
            root_indices.extend(start + root for root in local_roots)
        yield _build_star_edges(batch["doc_id"].to_numpy(), root_indices)

    return staged(
        map_groups(
            blocks, ["block"], build_edges, _EDGE_FIELDS, rank("doc_id")
        ).distinct()
    )


def _find_probe_ids(
    signatures: DataFrame, blocking_edges: DataFrame, params: JaccardParams
) -> DataFrame:
    """Return ids that cover at least one document of every similar pair.

    A pair without a blocking edge shares no rare shingle, so its smaller set can contain only a
    few: a ninth of its size at 80 percent, versus the fifth that puts a set in a candidate group.
    """
    max_rare = col("n_shingles") * (100 - params.percent) / (100 + params.percent)
    mostly_common = signatures.filter(F.size("rare") <= max_rare).select("doc_id")
    return mostly_common.union(blocking_edges.select(explode(array("a", "b"))))


def _build_candidate_group_sets(
    docs: DataFrame,
    signatures: DataFrame,
    blocking_edges: DataFrame,
    params: JaccardParams,
) -> DataFrame:
    """Return each candidate's ``shingles``, group (``family``) and group tile count (``tiles``).

    Blocking on a common shingle would create an oversized block. It becomes a graph node instead,
    which puts all documents with that shingle in their prefix into one candidate group.
    """
    edges = blocking_edges.union(signatures.select("doc_id", explode("common")))
    sizes = signatures.select("doc_id", "n_shingles", col("doc_id").alias("family"))
    members = replace_with_roots(sizes, "family", find_component_roots(edges))
    candidate_groups = (
        members.groupBy("family")
        .agg(count("*").alias("members"), _tile_count(params).alias("tiles"))
        .filter(col("members") > 1)
    )
    members = members.join(lookup_side(candidate_groups), "family").select(
        "doc_id", "family", "tiles"
    )

    def build_shingle_columns(texts: pa.Array) -> Sequence:
        sets = list(iter_shingle_sets(texts, params.words))
        return [len(shingles) for shingles in sets], sets

    candidate_docs = docs.select("doc_id", "text").join(
        lookup_side(members.distinct()), "doc_id"
    )
    schema = "n_shingles long, shingles array<long>"
    sets = map_texts(
        candidate_docs, lambda: build_shingle_columns, schema, keep=members.columns
    )
    return sets.filter(col("n_shingles") > 0)


def _find_exact_components(
    sets: DataFrame, probe_ids: DataFrame, params: JaccardParams
) -> DataFrame:
    """Map documents to the roots of their connected components.

    The first pass compares only adjacent tiles. This resolves groups of up to two tiles and merges
    large clusters of duplicates in linear time. The second pass compares the tile pairs that may
    still contain a new edge.
    """
    tile_id = _tile_id("tiles")
    num_tiles = col("tiles")
    tile_pair_ids = array(
        greatest(tile_id - 1, lit(0)), greatest(least(tile_id, num_tiles - 2), lit(0))
    )
    adjacent_pairs = sets.withColumn("cell", explode(array_distinct(tile_pair_ids)))
    roots = find_component_roots(
        _find_exact_edges(adjacent_pairs, ["family", "cell"], params)
    )
    large_group_sets = sets.filter(num_tiles > 2)
    if large_group_sets.isEmpty():
        return roots
    unresolved_pairs = _assign_unresolved_tile_pairs(
        large_group_sets, roots, probe_ids, params
    )
    edges = _find_exact_edges(unresolved_pairs, ["family", "low", "high"], params)
    new_edges = replace_with_roots(
        replace_with_roots(edges, "a", roots), "b", roots
    ).filter(col("a") != col("b"))
    return (
        roots if new_edges.isEmpty() else find_component_roots(new_edges.union(roots))
    )


def _assign_unresolved_tile_pairs(
    sets: DataFrame, roots: DataFrame, probe_ids: DataFrame, params: JaccardParams
) -> DataFrame:
    """Assign sets to the tile pairs (``low``, ``high``) that may contain a new edge.

    Sets are split into subgroups (``part``) that need no internal comparison. Each multi-tile
    component is one subgroup. The other documents not in ``probe_ids``, such as pages that share
    only a template, form another. The rest have a null ``part`` and are also compared internally.
    """
    non_probe_ids = (
        sets.select("doc_id").subtract(probe_ids).withColumn("idle", lit("idle"))
    )
    sets = replace_with_roots(
        sets.drop("tiles").withColumn("leader", col("doc_id")), "leader", roots
    )
    large_components = (
        sets.groupBy("leader")
        .agg(_tile_count(params).alias("tiles"))
        .filter(col("tiles") > 1)
    )
    sets = (
        sets.join(
            lookup_side(large_components.selectExpr("leader", "leader AS part")),
            "leader",
            "left",
        )
        .join(lookup_side(non_probe_ids), "doc_id", "left")
        .withColumn("part", coalesce(col("part").cast("string"), "idle"))
    )
    subgroups = sets.groupBy("family", "part").agg(_tile_count(params).alias("tiles"))
    subgroup_pairs = (
        subgroups.toDF("family", "own_part", "own_tiles")
        .join(subgroups.toDF("family", "other_part", "other_tiles"), "family")
        .filter(isnull("own_part") | ~col("own_part").eqNullSafe(col("other_part")))
    )
    own_key = xxhash64(_tile_id("own_tiles"), "part")
    other_key = xxhash64("other_tile", "other_part")
    return (
        sets.join(lookup_side(subgroup_pairs), "family")
        .filter(col("part").eqNullSafe(col("own_part")))
        .withColumn("other_tile", explode(sequence(lit(0), col("other_tiles") - 1)))
        .withColumns(
            {"low": least(own_key, other_key), "high": greatest(own_key, other_key)}
        )
    )


def _find_exact_edges(
    sets: DataFrame, group_keys: Sequence[str], params: JaccardParams
) -> DataFrame:
    """Group by ``group_keys`` and return edges that span the exact components of each group."""

    def build_edges(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Sequence]:
        shingles, set_offsets = unpack_list_array(batch["shingles"])
        root_indices = []
        for start, end in pairwise(offsets.tolist()):
            bounds = set_offsets[start : end + 1]
            bitmaps = _build_exact_bitmaps(
                shingles[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            local_roots = find_set_components(
                bitmaps, np.diff(bounds).tolist(), params.percent, exact=True
            )
            root_indices.extend(start + root for root in local_roots)
        yield _build_star_edges(batch["doc_id"].to_numpy(), root_indices)

    members = sets.select(*group_keys, "doc_id", "shingles")
    return staged(
        map_groups(members, group_keys, build_edges, _EDGE_FIELDS, rank("doc_id"))
    )


def _count_links(sets: DataFrame, roots: DataFrame, params: JaccardParams) -> DataFrame:
    """Compute ``n_links`` for each document.

    Identical sets are deduplicated and counted, then all tile pairs of a component are compared.
    """
    digest = struct(xxhash64("shingles"), xxhash64(lit(1), "shingles"))
    sets = replace_with_roots(
        sets.withColumns({"leader": col("doc_id"), "digest": digest}), "leader", roots
    )
    distinct_sets = staged(
        sets.groupBy("leader", "digest", "n_shingles").agg(
            first("shingles").alias("shingles"), count("*").alias("copies")
        )
    )
    tile_counts = distinct_sets.groupBy("leader").agg(
        _tile_count(params).alias("tiles")
    )
    tile_pairs = (
        distinct_sets.join(lookup_side(tile_counts), "leader")
        .withColumn("tile", pmod(xxhash64("digest"), col("tiles")))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
    )

    def count_similar(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Sequence]:
        copies, tile, low, high = (
            batch[name].to_numpy() for name in ("copies", "tile", "low", "high")
        )
        link_counts = (copies - 1) * (low == high)
        for start, end in pairwise(offsets.tolist()):
            shingles, bounds = unpack_list_array(batch["shingles"][start:end])
            side_indices = (
                np.flatnonzero(tile[start:end] == side[start]) for side in (low, high)
            )
            bitmaps = _build_exact_bitmaps(shingles, bounds)
            sizes = np.diff(bounds).tolist()
            for left, right in iter_similar_pairs(
                bitmaps, sizes, params.percent, *side_indices
            ):
                if low[start] != high[start] or left < right:
                    link_counts[start + left] += copies[start + right]
                    link_counts[start + right] += copies[start + left]
        yield batch["digest"], link_counts

    schema = "digest struct<col1: long, col2: long>, similar long"
    totals = (
        map_groups(tile_pairs, ["leader", "low", "high"], count_similar, schema)
        .groupBy("digest")
        .agg(F.sum("similar").alias("n_links"))
    )
    sets_with_counts = sets.join(lookup_side(totals), "digest")
    return sets_with_counts.groupBy("doc_id").agg(F.max("n_links").alias("n_links"))


def _tile_count(params: JaccardParams) -> Column:
    """Return an aggregate expression for the number of tiles a group of sets needs."""
    min_set_size = lit(params.tile_shingles / _MAX_DOCUMENTS_PER_TILE)
    return ceil(
        F.sum(greatest("n_shingles", ceil(min_set_size))) / params.tile_shingles
    )


def _tile_id(tile_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(tile_count_col))


def _build_star_edges(
    ids: np.ndarray, root_indices: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Link each member to its top-ranked root, so connected components converges in one step."""
    is_non_root = ids != ids[root_indices]
    return ids[is_non_root], ids[root_indices][is_non_root]


def _fold_bitmaps(bitmaps: Sequence[bytes]) -> list[int]:
    """OR-fold hashed bitmaps to the width of the narrowest. All widths must be powers of two."""
    width = min(map(len, bitmaps))
    folded = [0] * len(bitmaps)
    for i, bitmap in enumerate(bitmaps):
        for start in range(0, len(bitmap), width):
            folded[i] |= int.from_bytes(bitmap[start : start + width], "little")
    return folded


def _build_exact_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Build a bitmap per set, with one bit for each shingle that occurs in more than one set."""
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    bit_positions = (np.cumsum(doc_freqs > 1) * (doc_freqs > 1))[shingle_ids]
    width, bitmaps = bit_positions.max() + 1, []
    for start, end in pairwise(offsets.tolist()):
        bits = np.zeros(width, bool)
        bits[bit_positions[start:end]] = True
        bitmaps.append(int.from_bytes(np.packbits(bits[1:]).tobytes(), "little"))
    return bitmaps
