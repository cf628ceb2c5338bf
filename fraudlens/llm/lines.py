"""Line-level deduplication across documents, using only DataFrame functions.

Per-line statistics are stored in levelled sorted runs, as in an LSM tree, so a corpus can be
ingested incrementally: each batch is merge-joined against the existing runs and adds a new one.
"""

import uuid
from dataclasses import dataclass
from itertools import count
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from fraudlens.errors import StorageError
from fraudlens.operators.skew import lookup_side
from fraudlens.sources.files import HadoopFileSystem
from fraudlens.workspace import new_scratch_path

_RUN_FIELDS = "line_hash binary, n_documents long, keeper long"


@dataclass(frozen=True)
class LineRule:
    """Thresholds for treating a line as repeated.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line must
    have at least ``min_length`` code points and occur in at least ``min_documents`` documents.
    """

    min_length: int = 40
    min_documents: int = 5


DEFAULT_LINE_RULE = LineRule()


@dataclass(frozen=True)
class LineHashRunStore:
    """A single-writer store of sorted line hash runs in ``<folder>/level=<l>/run=<r>``.

    Each entry holds a line's document count and its ``keeper``, the largest ``doc_id`` containing
    it. Batch ``r`` becomes run ``r`` of level 0, and every ``fanout`` runs of a level are compacted
    into one run of the next, so the number of live runs is logarithmic in the number of batches.
    """

    spark: SparkSession
    folder: str
    rule: LineRule = DEFAULT_LINE_RULE
    fanout: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("a compaction must merge at least two runs")

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Ingest the ``hash_lines`` output for new documents, skipping batches already ingested.

        Batch ids must be consecutive from 0. A sort-merge anti-join drops lines that a run already
        records as repeated, unless the batch has a larger ``keeper`` id for them.
        """
        next_batch_id = self._runs_of(0)
        if batch_id > next_batch_id:
            raise StorageError(
                f"batch {next_batch_id} must be added before batch {batch_id}"
            )
        if batch_id == next_batch_id:
            batch_stats = lines.groupBy("line_hash").agg(
                count_distinct("doc_id").alias("n_documents"),
                F.max("doc_id").cast("long").alias("keeper"),
            )
            known_repeats = (
                self._read(self.live_runs()).filter(self._is_repeated()).hint("merge")
            )
            is_redundant = (batch_stats.line_hash == known_repeats.line_hash) & (
                batch_stats.keeper < known_repeats.keeper
            )
            self._write(
                batch_stats.join(known_repeats, is_redundant, "left_anti"), 0, batch_id
            )
        self._compact()

    def repeated(self) -> DataFrame:
        """Return the ``line_hash`` and ``keeper`` of every repeated line ingested so far."""
        return (
            self._merged(self.live_runs())
            .filter(self._is_repeated())
            .drop("n_documents")
        )

    def live_runs(self) -> list[str]:
        """Return the paths of runs not yet superseded by compaction."""
        return [
            self._path(level, run)
            for level in HadoopFileSystem(self.spark).partition_numbers(
                self.folder, "level"
            )
            for run in range(
                self.fanout * self._runs_of(level + 1), self._runs_of(level)
            )
        ]

    def _compact(self) -> None:
        for level in count():
            num_target_runs = self._runs_of(level) // self.fanout
            if not num_target_runs:
                return
            for run in range(self._runs_of(level + 1), num_target_runs):
                source_runs = range(run * self.fanout, (run + 1) * self.fanout)
                merged = self._merged(
                    [self._path(level, source) for source in source_runs]
                )
                self._write(merged, level + 1, run)

    def _merged(self, paths: list[str]) -> DataFrame:
        agg_exprs = F.sum("n_documents").alias("n_documents"), F.max("keeper").alias(
            "keeper"
        )
        return self._read(paths).groupBy("line_hash").agg(*agg_exprs)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(_RUN_FIELDS).parquet(*paths)

    def _write(self, entries: DataFrame, level: int, run: int) -> None:
        """Write to a staging path, then rename it so readers never see a partial run."""
        fs = HadoopFileSystem(self.spark)
        staging_path = f"{self.folder}/_attempts/{uuid.uuid4().hex}"
        entries.sortWithinPartitions("line_hash").write.parquet(staging_path)
        fs.make_folder(f"{self.folder}/level={level}")
        fs.move(staging_path, self._path(level, run))

    def _runs_of(self, level: int) -> int:
        runs = HadoopFileSystem(self.spark).partition_numbers(
            f"{self.folder}/level={level}", "run"
        )
        return max(runs, default=-1) + 1

    def _path(self, level: int, run: int) -> str:
        return f"{self.folder}/level={level}/run={run}"

    def _is_repeated(self) -> Column:
        return col("n_documents") >= self.rule.min_documents


def drop_repeated_lines(
    docs: DataFrame,
    rule: LineRule = DEFAULT_LINE_RULE,
    batches: int = 4,
    counts: bool = True,
) -> DataFrame:
    """Remove each repeated line from all documents but the one with the largest id.

    All rows and columns are preserved, with ``text`` deduplicated. ``counts`` adds or overwrites
    ``n_lines`` (the original line count) and ``n_dropped``. A null text counts as one empty line
    and stays null. Rows that share an id count as one document. Rows with a null id are excluded
    from document counts and keep their text. The number of ``batches`` does not affect the result.
    """
    spark = docs.sparkSession
    scratch_dir = new_scratch_path(spark, "lines")
    # Ingest the largest ids first so that later batches never change a line's keeper.
    quantiles = [batch_id / batches for batch_id in range(1, batches)]
    boundaries = (
        docs.select("doc_id").approxQuantile("doc_id", quantiles, 0.01)
        if quantiles
        else []
    )
    batch_col = sum(
        ((col("doc_id") < boundary).cast("int") for boundary in boundaries), lit(0)
    )
    hashed_lines = hash_lines(docs, rule).withColumn("batch", batch_col)
    hashed_lines.write.partitionBy("batch").parquet(f"{scratch_dir}/keyed")
    lines = spark.read.schema(hashed_lines.schema).parquet(f"{scratch_dir}/keyed")

    store = LineHashRunStore(spark, f"{scratch_dir}/runs", rule)
    for batch_id in range(len(boundaries) + 1):
        store.add(batch_id, lines.filter(col("batch") == batch_id))
    return remove_lines(docs, lines, store.repeated(), counts)


def hash_lines(docs: DataFrame, rule: LineRule = DEFAULT_LINE_RULE) -> DataFrame:
    """Return the position and 128-bit ``line_hash`` of normalized lines meeting ``min_length``."""
    stripped = btrim("line", lit(whitespace))
    line_hash = unhex(md5(translate(stripped, ascii_uppercase, ascii_lowercase)))
    return (
        docs.filter(isnotnull("doc_id"))
        .select("doc_id", "text", xxhash64("text").alias("text_hash"))
        .select(
            "doc_id",
            "text_hash",
            posexplode(_split_lines("text")).alias("line_no", "line"),
        )
        .filter(length(stripped) >= rule.min_length)
        .select("doc_id", "text_hash", "line_no", line_hash.alias("line_hash"))
    )


def remove_lines(
    docs: DataFrame, lines: DataFrame, repeated: DataFrame, counts: bool = True
) -> DataFrame:
    """Remove hashed ``lines`` found in ``repeated`` from every document except their ``keeper``."""
    lines_to_drop = (
        lines.join(lookup_side(repeated), "line_hash")
        .filter(col("doc_id") != col("keeper"))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line_no").alias("dropped"))
    )
    joined = (
        docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
        )
        .join(lookup_side(lines_to_drop), ["doc_id", "text_hash"], "left")
        .withColumn("lines", _split_lines("row.text"))
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    is_unchanged = isnull("dropped")
    row = col("row").withField(
        "text", when(is_unchanged, col("row.text")).otherwise(deduped_text)
    )
    if counts:
        row = row.withField("n_lines", size("lines").cast("long"))
        row = row.withField("n_dropped", zeroifnull(array_size("dropped")).cast("long"))
    return joined.select(row.alias("row")).select("row.*")


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")
