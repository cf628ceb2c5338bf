"""Business configuration. Defaults match the production values."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from fraudlens.schema import FEATURES, HISTORY_SCHEMA, KEY_TYPE

MODEL_NAME = "fraud_prod"
SEED = 42
TRAIN_FRACTION = 0.7


@dataclass(frozen=True)
class CounterPolicy:
    """Windowing, expiry and blocking settings for the velocity counter.

    Payments are counted per ``key`` in tumbling windows. The running count is published after
    every refresh interval (a *tick*) in which it changed, and is served until it is overwritten or
    its TTL expires. A served count strictly above ``threshold`` blocks the payment.
    """

    key: str = KEY_TYPE
    window_seconds: int = 300
    refresh_seconds: int = 30
    ttl_seconds: int = 360
    lateness_seconds: int = 60
    threshold: int = 10

    def __post_init__(self) -> None:
        if self.key not in HISTORY_SCHEMA.names:
            raise ValueError(f"the counter key must be one of {HISTORY_SCHEMA.names}")
        if min(self.window_seconds, self.refresh_seconds, self.ttl_seconds) <= 0:
            raise ValueError(
                "the window, refresh period and time to live must be positive"
            )
        if (
            self.window_seconds % self.refresh_seconds
            or self.ttl_seconds % self.refresh_seconds
        ):
            raise ValueError(
                "the refresh period must divide the window and the time to live"
            )

    @property
    def key_schema(self) -> StructType:
        """Schema containing only the key column."""
        return StructType([HISTORY_SCHEMA[self.key]])

    @property
    def window_ticks(self) -> int:
        """Window duration in ticks."""
        return self.window_seconds // self.refresh_seconds

    @property
    def ttl_ticks(self) -> int:
        """TTL of a published count in ticks."""
        return self.ttl_seconds // self.refresh_seconds


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters and feature columns.

    Training uses all labelled rows, or a uniform sample of about ``max_fit_rows`` rows if set.
    Counts, scores and metrics always cover every row. Above ``max_single_rows`` rows, equivalent
    rows are aggregated into counts before being passed to MLlib, so no rows are dropped.
    """

    num_trees: int = 50
    max_depth: int = 10
    seed: int = SEED
    features: tuple[str, ...] = FEATURES
    max_fit_rows: int | None = None
    max_single_rows: int = 5_000_000


DEFAULT_POLICY = CounterPolicy()
DEFAULT_FOREST = ForestParams()
