"""Size-limited sampling of labelled texts for classifier training."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, md5, octet_length, xxhash64

from fraudlens.llm.tasks import Batches, map_batches, sanitize_text
from fraudlens.operators.skew import lookup_side
from fraudlens.workspace import staged

_SAMPLE_SCHEMA = pa.schema([("text", pa.string()), ("label", pa.int32())])


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample. Texts are never truncated."""

    rows: int = 20_000
    text_bytes: int = 32 * 2**20


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], tuple]) -> tuple:
    """Run ``fit`` on ``sample_labelled_texts`` output on an executor; collect only the result."""

    def fit_partition(batches: Batches) -> Iterator[Sequence]:
        table = pa.Table.from_batches(
            (b.cast(_SAMPLE_SCHEMA) for b in batches), _SAMPLE_SCHEMA
        )
        yield ([pickle.dumps(fit(table))],)

    # Spark may not launch a task for an empty sample.
    results = map_batches(sample.coalesce(1), fit_partition, "result binary").collect()
    return (
        pickle.loads(results[0].result)
        if results
        else fit(_SAMPLE_SCHEMA.empty_table())
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample distinct texts and their ``label`` deterministically by ``doc_id`` hash.

    Rows with a null id or a label other than 0 or 1 are skipped. Texts are deduplicated and
    labelled 1 if any duplicate is labelled 1. The byte limit is computed from text sizes alone,
    so only texts within the limit are shuffled to the single output partition.
    """
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1) & isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limits.rows)
    )
    distinct_texts = staged(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(sanitize_text().alias("text"))
        .agg(F.max("label").alias("label"), F.min("draw").alias("draw"))
        .withColumns({"size": octet_length("text"), "digest": md5("text")})
        .filter(col("size") <= limits.text_bytes)
    )
    cumulative_window = Window.orderBy("draw", "digest").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_sizes = distinct_texts.select(
        "digest", F.sum("size").over(cumulative_window).alias("filled")
    )
    return (
        distinct_texts.join(
            lookup_side(cumulative_sizes.filter(col("filled") <= limits.text_bytes)),
            "digest",
        )
        .repartition(1)
        .sortWithinPartitions("draw", "digest")
        .select("text", "label")
    )
