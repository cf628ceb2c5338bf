"""Feature and latency quantiles, and drift metrics for live features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    create_map,
    exists,
    floor,
    lit,
    ln,
    log1p,
    percentile_approx,
    posexplode,
    signum,
    size,
    transform,
    zip_with,
)

from fraudlens.functions.clock import utc_date, utc_hour
from fraudlens.functions.numbers import bin_number
from fraudlens.functions.payments import finite_or_null
from fraudlens.operators.skew import with_running_aggregates
from fraudlens.schema import FEATURES
from fraudlens.workspace import checkpoint_and_measure

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

_BIN_SMOOTHING = 0.5


def approx_bin_edges(
    df: DataFrame, num_bins: int = 32, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each feature in one scan."""
    probs = lit([i / num_bins for i in range(1, num_bins)])
    quantiles = df.agg(
        F.count("*").alias("usable_rows"),
        *(
            percentile_approx(col(name).cast("double"), probs, QUANTILE_ACCURACY).alias(
                name
            )
            for name in features
        ),
    )
    return (
        quantiles.unpivot("usable_rows", list(features), "feature", "edges")
        .select("feature", "usable_rows", posexplode("edges").alias("place", "edge"))
        .select("feature", (col("place") + 1).alias("edge_no"), "usable_rows", "edge")
    )


def hourly_latency(requests: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per hour, ignoring non-finite values."""
    latency = finite_or_null("latency_ms")
    quantiles = percentile_approx(
        latency, list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return requests.groupBy(utc_hour("received_at").alias("hour_start")).agg(
        F.count("*").alias("requests"),
        F.count(latency).alias("timed"),
        *(quantiles[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)),
    )


def exact_bin_edges(
    df: DataFrame, num_bins: int, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Find the distinct values at ranks ``ceil(k * total / num_bins)`` for each feature.

    Features must have no missing values. Returns ``feature``, ``edge``, the cumulative row count
    up to and including that value (``through``) and the ``total`` row count. Ranks come from
    running sums over the distinct values, partitioned into log-scale blocks about 0.1% wide, so
    the input is scanned once and never sorted.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in features))
    value_counts, num_values = checkpoint_and_measure(
        numeric_df.unpivot([], list(features), "feature", "edge")
        .groupBy("feature", "edge")
        .count(),
        col("count"),
    )
    total = num_values // len(features)
    block = signum("edge") * floor(1000 * log1p(F.abs("edge")))
    ranked = with_running_aggregates(
        value_counts,
        ["feature"],
        ["edge"],
        block.cast("bigint"),
        {"through": ("sum", "count")},
    )
    ranks = array(
        *(lit(-(-k * total // num_bins)).cast("bigint") for k in range(1, num_bins))
    )
    max_rank = col("through")
    is_edge = exists(
        ranks, lambda rank: (max_rank - col("count") < rank) & (rank <= max_rank)
    )
    edges = ranked.filter(is_edge).select("feature", "edge", "through")
    return edges.withColumn("total", lit(total))


def population_drift(
    baseline: DataFrame,
    requests: DataFrame,
    num_bins: int = 10,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute each feature's daily population stability index (PSI) against the baseline.

    Bin edges are the baseline's exact quantiles; fewer than ``num_bins`` per feature are collected
    to the driver. Returns no rows if the baseline is empty.
    """
    all_edges = sorted(exact_bin_edges(baseline, num_bins, features).collect())
    request_bins, baseline_counts = [], []
    for name in features:
        edges = [row for row in all_edges if row.feature == name]
        cumulative = [
            0,
            *(row.through for row in edges),
            *(row.total for row in edges[:1]),
        ]
        bin_counts = [
            lit(upper - lower) for lower, upper in zip(cumulative, cumulative[1:])
        ]
        request_bins.append(bin_number(name, [row.edge for row in edges]).alias(name))
        baseline_counts += [lit(name), array(*bin_counts).cast("array<bigint>")]

    histograms = (
        requests.select(utc_date("received_at").alias("request_date"), *request_bins)
        .unpivot("request_date", list(features), "feature", "bin")
        .groupBy("request_date", "feature")
        .agg(
            F.count("*").alias("requests"),
            array(*(count_if(col("bin") == i) for i in range(num_bins))).alias("seen"),
        )
        .withColumn("expected", create_map(*baseline_counts)[col("feature")])
        .withColumn("bins", size("expected"))
        .filter(col("bins") > 0)
    )
    psi_terms = zip_with(
        _smoothed_shares(F.slice("seen", 1, col("bins"))),
        _smoothed_shares(col("expected")),
        lambda actual, expected: (actual - expected) * ln(actual / expected),
    )
    return histograms.select(
        "request_date",
        "feature",
        "bins",
        "requests",
        _array_sum(psi_terms).alias("psi"),
    )


def _smoothed_shares(counts: Column) -> Column:
    smoothed = transform(counts, lambda count: count + _BIN_SMOOTHING)
    return transform(smoothed, lambda count: count / _array_sum(smoothed))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
