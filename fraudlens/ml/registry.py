"""Training run tracking and the versioned model registry."""

import secrets
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    isnotnull,
    lit,
    posexplode,
    sort_array,
)
from pyspark.sql.types import ArrayType, StructType

from fraudlens.config import MODEL_NAME, ForestParams
from fraudlens.errors import NoModelError
from fraudlens.ml.forest import NODE_SCHEMA, Forest
from fraudlens.schema import (
    DOUBLE,
    FEATURES,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from fraudlens.session import records_to_dataframe
from fraudlens.sources.files import HadoopFileSystem

# The last four columns are null in runs that were logged without them.
RUN_SCHEMA = build_schema(
    run_id=LONG,
    experiment=STRING,
    started_at=TIMESTAMP,
    num_trees=INT,
    max_depth=INT,
    pr_auc=DOUBLE,
    model_name=STRING,
    model_version=INT,
    features=ArrayType(STRING),
    usable_rows=LONG,
    train_rows=LONG,
    test_rows=LONG,
)
STORED_NODE_SCHEMA = build_schema(build_schema(run_id=LONG), NODE_SCHEMA)


@dataclass(frozen=True)
class Model:
    """A registered forest and the record of the training ``run`` that produced it."""

    run: Row
    forest: Forest

    @property
    def version(self) -> int:
        """The version number, scoped to the model name."""
        return self.run.model_version

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``model_version`` and ``score`` columns."""
        return self.forest.apply(df.withColumn("model_version", lit(self.version)))


class ModelRegistry:
    """A registry backed by two append-only Parquet tables: ``model_runs`` and ``forest_nodes``.

    A run is registered if it has a version. The run record is written last, so a partially saved
    model is never served. Only one training job may write at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._runs_path = f"{folder}/model_runs.parquet"
        self._nodes_path = f"{folder}/forest_nodes.parquet"

    def runs(self) -> DataFrame:
        """Return all logged runs, including unregistered ones."""
        return self._read(self._runs_path, RUN_SCHEMA)

    def registered(self) -> DataFrame:
        """Return the runs that have a model version."""
        return self.runs().filter(isnotnull("model_version"))

    def nodes(self) -> DataFrame:
        """Return the tree nodes of all saved forests."""
        return self._read(self._nodes_path, STORED_NODE_SCHEMA)

    def pipeline_path(self, run_id: int) -> str:
        """Return the ``PipelineModel.load`` path for a run registered in this folder."""
        return f"{self.folder}/pipelines/{run_id}"

    def latest_version(self, model_name: str = MODEL_NAME) -> int | None:
        """Return the highest version of ``model_name``, or ``None`` if it has no versions."""
        return (
            self.runs()
            .filter(col("model_name") == model_name)
            .agg(F.max("model_version"))
            .first()[0]
        )

    def newest_runs(self, limit: int, model_name: str = MODEL_NAME) -> list[Row]:
        """Return up to ``limit`` runs by descending version; raise ``NoModelError`` if none."""
        registered_df = self.registered().filter(col("model_name") == model_name)
        if runs := registered_df.orderBy(desc("model_version")).take(limit):
            return runs
        raise NoModelError(f"no version of {model_name} is registered in {self.folder}")

    def load(self, model_name: str = MODEL_NAME, version: int | None = None) -> Model:
        """Load a model version, defaulting to the highest regardless of its metric or date."""
        if version is None:
            return self.model_of(self.newest_runs(1, model_name)[0])
        condition = (col("model_name") == model_name) & (
            col("model_version") == version
        )
        if run := self.runs().filter(condition).first():
            return self.model_of(run)
        raise NoModelError(
            f"version {version} of {model_name} is not registered in {self.folder}"
        )

    def thresholds(self) -> dict[str, list[float]]:
        """Return each feature's sorted, distinct split thresholds across all registered models."""
        exploded_features = posexplode(coalesce("features", lit(list(FEATURES))))
        features_df = self.registered().select(
            "run_id", exploded_features.alias("feature_no", "feature")
        )
        splits = features_df.join(
            self.nodes(), ["run_id", "feature_no"], "left"
        ).groupBy("feature")
        return dict(splits.agg(sort_array(collect_set("threshold"))).collect())

    def model_of(self, run: Row) -> Model:
        """Load the model for a run record."""
        nodes_df = self.nodes().filter(col("run_id") == run.run_id)
        return Model(run, Forest.from_nodes(nodes_df, run.features or FEATURES))

    def register(self, run: dict, nodes_df: DataFrame) -> int:
        """Save a run's forest as the next version of its model and return that version."""
        run_nodes_df = nodes_df.withColumn("run_id", lit(run["run_id"])).to(
            STORED_NODE_SCHEMA
        )
        run_nodes_df.write.mode("append").parquet(self._nodes_path)
        version = (self.latest_version(run["model_name"]) or 0) + 1
        self.log({**run, "model_version": version})
        return version

    def log(self, *records: dict) -> None:
        """Append records from :func:`create_run_record` to the run log as a single file."""
        runs_df = records_to_dataframe(self.spark, records, RUN_SCHEMA)
        runs_df.coalesce(1).write.mode("append").parquet(self._runs_path)

    def copy_from(
        self, source: "ModelRegistry", condition: Column | None = None
    ) -> None:
        """Copy matching runs and their nodes from another registry, e.g. to promote to production."""
        runs_df = (
            source.runs() if condition is None else source.runs().filter(condition)
        )
        nodes_df = source.nodes().join(runs_df, "run_id", "left_semi")
        new_nodes_df = nodes_df.join(
            self.nodes(), ["run_id", "tree_no", "node_no"], "left_anti"
        )
        new_nodes_df.write.mode("append").parquet(self._nodes_path)
        runs_df.join(self.runs(), "run_id", "left_anti").write.mode("append").parquet(
            self._runs_path
        )

    def _read(self, path: str, schema: StructType) -> DataFrame:
        if not HadoopFileSystem(self.spark).exists(path):
            return records_to_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)


def create_run_record(
    params: ForestParams, experiment: str, model_name: str = MODEL_NAME
) -> dict:
    """Create a run record with a random ``run_id`` and the current time as ``started_at``."""
    return {
        "run_id": secrets.randbits(63),
        "experiment": experiment,
        "started_at": datetime.now(UTC),
        "num_trees": params.num_trees,
        "max_depth": params.max_depth,
        "model_name": model_name,
        "features": list(params.features),
    }
