"""Find near-duplicate embeddings using binary codes, then verify them in double precision.

Identical vectors are counted and deduplicated first. Random-hyperplane locality-sensitive hashing
(LSH) assigns each distinct vector to one bucket per *band*, and only the codes are shuffled to the
buckets. If the upper confidence bound of a pair's estimated cosine similarity reaches the
threshold, both vectors are fetched and compared exactly. Tasks emit a count and one link per vector
instead of all pairs. Large buckets are split into *tiles*, which a task processes two at a time.

Vectors within half the threshold angle of a common centre are all linked to each other. In a large
bucket they form a *core*, whose links are counted without pairwise comparison, so a large cluster
of near-duplicates is compared only with the vectors outside it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fraudlens.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    build_list_array,
    unpack_list_array,
)
from fraudlens.llm.binary_codes import Quantizer
from fraudlens.llm.tasks import Batches, map_batches, map_groups
from fraudlens.operators.components import (
    find_component_roots,
    replace_with_roots,
    rank,
)
from fraudlens.operators.skew import lookup_side
from fraudlens.workspace import staged

_BUCKET_COLUMNS = ["dimension", "band", "bucket"]
_TILE_PAIR_COLUMNS = [*_BUCKET_COLUMNS, "low", "high"]
_MIN_HYPERPLANES = 8
# Well above the rounding error of a double-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorParams:
    """Parameters for linking vectors whose cosine similarity is at least ``threshold``.

    The band count is chosen so that a pair at the threshold shares a bucket with probability
    ``recall``; more similar pairs collide more often. A pair is verified exactly unless its
    estimate is more than ``deviations`` standard errors below the threshold. ``bucket_rows`` is
    the target bucket size.
    """

    threshold: float = 0.95
    recall: float = 0.9999
    deviations: float = 4.5
    bucket_rows: int = 128
    tile_rows: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    def banding(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of bands and of hyperplanes per band for ``num_vectors`` vectors."""
        num_planes = max(
            _MIN_HYPERPLANES, (num_vectors // self.bucket_rows).bit_length()
        )
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob)),
            num_planes,
        )


DEFAULT_VECTOR_PARAMS = VectorParams()


def find_near_duplicate_vectors(
    embeddings: DataFrame, params: VectorParams = DEFAULT_VECTOR_PARAMS
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and the row with that id is
    kept. Null vectors, zero vectors and vectors with a null or non-finite element have no links.
    Vectors of different dimensions are never linked. Rows with a null id have no links and are
    kept. Duplicate rows count as separate vectors and are linked to each other.
    """
    content_hash = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    digest = when(isnotnull("vec_id") & _is_finite_nonzero("embedding"), content_hash)
    hashed_rows = embeddings.select("vec_id", "embedding", digest.alias("digest"))
    distinct_vectors = staged(
        hashed_rows.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    codes = staged(_quantize_vectors(distinct_vectors, params))
    skewed_buckets = _find_skewed_buckets(codes, params)
    cores = lookup_side(_assign_cores(distinct_vectors, codes, skewed_buckets, params))
    codes = replace_with_roots(codes.withColumn("core", col("node")), "core", cores)
    candidates = _find_candidates(
        _assign_tile_pairs(codes, skewed_buckets, params), params
    )
    vectors = distinct_vectors.drop("digest", "first_id").join(
        codes.drop("dimension", "core"), "node"
    )
    links = staged(
        _verify_candidates(candidates.join(vectors, "node"), params).union(
            _count_core_links(cores)
        )
    )

    roots = find_component_roots(links.selectExpr("node AS a", "root AS b"))
    nodes = replace_with_roots(
        distinct_vectors.drop("embedding").withColumn("leader", col("node")),
        "leader",
        roots,
    )
    component_ids = nodes.groupBy("leader").agg(F.min("first_id").alias("component_id"))
    results = (
        nodes.join(lookup_side(component_ids), "leader")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "digest", "component_id", expr("zeroifnull(links) + copies - 1 AS n_links")
        )
        .filter(col("n_links") > 0)
    )
    component = coalesce("component_id", "vec_id")
    return hashed_rows.join(lookup_side(results), "digest", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


class _QuantizerCache(dict):
    """Quantizers keyed by dimension, created lazily inside a task."""

    def __init__(self, seed: int) -> None:
        self._seed = seed

    def __missing__(self, dimension: int) -> Quantizer:
        return self.setdefault(dimension, Quantizer(dimension, self._seed))


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = forall(
        vector_col, lambda value: isnotnull(value) & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector_col, lambda value: value != 0)


def _quantize_vectors(vectors: DataFrame, params: VectorParams) -> DataFrame:
    """Compute each vector's binary ``code`` and its LSH bucket in every band."""
    num_bands, num_planes = params.banding(vectors.count())
    quantizers = _QuantizerCache(params.seed)

    def quantize_partition(batches: Batches) -> Iterator[Sequence]:
        for dimension, batch in _split_by_dimension(batches):
            unit_vectors = _normalize_vectors(batch["embedding"])
            codes = quantizers[dimension].encode(unit_vectors)
            rng = np.random.default_rng([params.seed, 1])
            buckets = np.empty((len(batch), num_bands), np.int64)
            for band in range(num_bands):
                sign_bits = (
                    unit_vectors @ rng.standard_normal((dimension, num_planes)) > 0
                )
                buckets[:, band] = sign_bits @ (1 << np.arange(num_planes))
            row_bounds = np.arange(len(batch) + 1)
            yield (
                batch["node"],
                np.full(len(batch), dimension),
                build_binary_array(codes, row_bounds * codes.shape[1]),
                build_list_array(buckets.ravel(), row_bounds * num_bands),
            )

    schema = "node long, dimension int, code binary, buckets array<long>"
    return map_batches(vectors.select("node", "embedding"), quantize_partition, schema)


def _explode_buckets(codes: DataFrame) -> DataFrame:
    return codes.select("*", posexplode("buckets").alias("band", "bucket")).drop(
        "buckets"
    )


def _find_skewed_buckets(codes: DataFrame, params: VectorParams) -> DataFrame:
    """Return the buckets larger than one tile, each with its best-ranked member as ``leader``."""
    size = count("*").alias("size")
    leader = min_by("node", rank("node")).alias("leader")
    buckets = _explode_buckets(codes).groupBy(_BUCKET_COLUMNS).agg(size, leader)
    return lookup_side(buckets.filter(col("size") > params.tile_rows).drop("size"))


def _assign_cores(
    vectors: DataFrame,
    codes: DataFrame,
    skewed_buckets: DataFrame,
    params: VectorParams,
) -> DataFrame:
    """Return each core member's ``node`` and ``copies``, with the core's centre as ``leader``.

    A node is assigned to the best-ranked sufficiently similar leader among its buckets, so
    near-duplicates share a leader even though each band partitions them differently.
    """
    min_similarity = math.cos(math.acos(params.threshold) / 2) + _ROUNDING_TOLERANCE

    def filter_by_similarity(batches: Batches) -> Iterator[Sequence]:
        for _, batch in _split_by_dimension(batches):
            similarities = (
                _normalize_vectors(batch["embedding"])
                * _normalize_vectors(batch["centre"])
            ).sum(axis=1)
            yield batch.select(["node", "copies", "leader"]).filter(
                similarities >= min_similarity
            ).columns

    candidate_leaders = (
        _explode_buckets(codes)
        .join(skewed_buckets, _BUCKET_COLUMNS)
        .select("node", "leader")
        .distinct()
    )
    centres = vectors.selectExpr("node AS leader", "embedding AS centre")
    pairs = candidate_leaders.join(
        vectors.select("node", "copies", "embedding"), "node"
    ).join(lookup_side(centres.join(skewed_buckets, "leader", "left_semi")), "leader")
    matches = map_batches(
        pairs, filter_by_similarity, "node long, copies long, leader long"
    )
    return matches.groupBy("node", "copies").agg(
        min_by("leader", rank("leader")).alias("leader")
    )


def _count_core_links(cores: DataFrame) -> DataFrame:
    """Count each node's ``links`` to the rest of its core, with the core's leader as ``root``."""
    totals = lookup_side(cores.groupBy("leader").agg(F.sum("copies").alias("total")))
    members = cores.join(totals, "leader")
    return members.selectExpr("node", "total - copies AS links", "leader AS root")


def _assign_tile_pairs(
    codes: DataFrame, skewed_buckets: DataFrame, params: VectorParams
) -> DataFrame:
    """Replicate each code to every tile pair (``low``, ``high``) that includes its ``tile``.

    The largest core of a skewed bucket goes into *inner* tiles, which are paired only with outer
    tiles.
    """
    bucketed_codes = _explode_buckets(codes)
    core_sizes = (
        bucketed_codes.join(skewed_buckets, _BUCKET_COLUMNS, "left_semi")
        .groupBy(*_BUCKET_COLUMNS, "core")
        .count()
    )
    tile_layout = core_sizes.groupBy(_BUCKET_COLUMNS).agg(
        max_by("core", "count").alias("inner_core"),
        ceil(F.max("count") / params.tile_rows).alias("inner"),
        ceil((F.sum("count") - F.max("count")) / params.tile_rows).alias("outer"),
    )
    num_inner = zeroifnull("inner")
    num_outer = coalesce("outer", lit(1))
    is_inner = col("core") == col("inner_core")
    node_hash = xxhash64("node")
    tile = when(is_inner, num_outer + pmod(node_hash, num_inner)).otherwise(
        pmod(node_hash, num_outer)
    )
    num_pairs = when(is_inner, num_outer).otherwise(num_outer + num_inner)
    return (
        bucketed_codes.join(lookup_side(tile_layout), _BUCKET_COLUMNS, "left")
        .filter(num_pairs > 0)
        .withColumn("tile", tile)
        .withColumn("other", explode(sequence(lit(0), num_pairs - 1)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .select(*_TILE_PAIR_COLUMNS, "tile", "node", "core", "code")
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    quantizers: _QuantizerCache,
    params: VectorParams,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the left and right row indices and a candidate mask for each tile pair.

    The mask excludes pairs that share a core or are ruled out by their binary codes.
    """
    column_names = "node", "core", "dimension", "tile", "low", "high"
    node, core, dimension, tile, low, high = (
        batch[name].to_numpy() for name in column_names
    )
    codes = unpack_binary_array(batch["code"])
    for start, end in pairwise(offsets.tolist()):
        indices = np.arange(start, end)
        left = indices[tile[indices] == low[start]]
        right = indices[tile[indices] == high[start]]
        if end - start > 1 and len(left) and len(right):
            estimates, std_errors = quantizers[int(dimension[start])].estimate(
                _gather_matrix(*codes, left),
                _gather_matrix(*codes, right),
                params.threshold,
            )
            pair_mask = estimates + params.deviations * std_errors >= params.threshold
            pair_mask &= core[left, None] != core[right]
            if low[start] == high[start]:
                pair_mask &= node[left, None] < node[right]
            yield left, right, pair_mask


def _find_candidates(tile_pairs: DataFrame, params: VectorParams) -> DataFrame:
    """Return the rows that belong to at least one candidate pair within their tile pair."""
    quantizers = _QuantizerCache(params.seed)

    def filter_candidates(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Sequence]:
        is_candidate = np.zeros(len(batch), bool)
        for left, right, pair_mask in _iter_candidate_pairs(
            batch, offsets, quantizers, params
        ):
            is_candidate[left] |= pair_mask.any(axis=1)
            is_candidate[right] |= pair_mask.any(axis=0)
        yield batch.drop_columns("code").filter(is_candidate).columns

    return map_groups(
        tile_pairs,
        _TILE_PAIR_COLUMNS,
        filter_candidates,
        tile_pairs.drop("code").schema.simpleString(),
    )


def _verify_candidates(candidates: DataFrame, params: VectorParams) -> DataFrame:
    """Verify candidate pairs using exact cosine similarity.

    Return one row per tile pair and linked node, with its ``links`` count (including copies) and
    a ``root`` it is connected to. A pair is counted only in the first band where it collides.
    """
    quantizers = _QuantizerCache(params.seed)

    def verify_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Sequence]:
        node, copies, band = (
            batch[name].to_numpy() for name in ("node", "copies", "band")
        )
        vectors = unpack_list_array(batch["embedding"])
        buckets = unpack_list_array(batch["buckets"])
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for left, right, pair_mask in _iter_candidate_pairs(
            batch, offsets, quantizers, params
        ):
            earlier_buckets = (
                _gather_matrix(*buckets, side).T[: band[left[0]]]
                for side in (left, right)
            )
            for left_buckets, right_buckets in zip(*earlier_buckets):
                pair_mask &= left_buckets[:, None] != right_buckets
            if pair_mask.any():
                (left_vectors, left_norms), (right_vectors, right_norms) = (
                    _rescale_vectors(_gather_matrix(*vectors, side))
                    for side in (left, right)
                )
                pair_mask &= (
                    left_vectors @ right_vectors.T / np.outer(left_norms, right_norms)
                    >= params.threshold
                )
                link_counts[left] += pair_mask @ copies[right]
                link_counts[right] += copies[left] @ pair_mask
                left_matches, right_matches = np.nonzero(pair_mask)
                _merge_components(
                    roots,
                    left[left_matches],
                    right[right_matches],
                    np.union1d(left, right),
                )
        yield node[link_counts > 0], link_counts[link_counts > 0], node[
            roots[link_counts > 0]
        ]

    return map_groups(
        candidates,
        _TILE_PAIR_COLUMNS,
        verify_batch,
        "node long, links long, root long",
        rank("node"),
    )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray, members: np.ndarray
) -> None:
    """Run union-find in place over edges ``(src, dst)``, rooting each component at its first row."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[members] != (grandparents := roots[roots[members]])).any():
            roots[members] = grandparents


def _split_by_dimension(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by ``embedding`` dimension."""
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            yield dimension, batch.filter(dimensions == dimension)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of the same dimension."""
    scaled, norms = _rescale_vectors(
        unpack_list_array(vectors)[0].reshape(len(vectors), -1)
    )
    return scaled / norms[:, None]


def _gather_matrix(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Gather equal-length rows of a ragged array into a matrix."""
    return values[
        offsets[indices, None]
        + np.arange(offsets[indices[0] + 1] - offsets[indices[0]])
    ]


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, scaled by powers of two to avoid over/underflow, and their norms."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled, np.linalg.norm(scaled, axis=1)
