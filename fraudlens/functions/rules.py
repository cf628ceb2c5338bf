"""Decision rules based on the model score and the recent payment count."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from fraudlens.config import DEFAULT_POLICY, CounterPolicy

# Actions and reasons returned to clients of the scoring service.
BLOCKED = "BLOQUEADO (FRAUDE)"
APPROVED = "APROVADO"
VELOCITY_REASON = "Alta frequência recente"
MODEL_REASON = "Modelo base"

FRAUD_THRESHOLD = 0.5


def predicts_fraud(score_col: str = "score") -> Column:
    """Check whether the model score exceeds the fraud threshold."""
    return col(score_col) > FRAUD_THRESHOLD


def prediction(score_col: str = "score") -> Column:
    """Return the predicted label: 1 for fraud, otherwise 0."""
    return predicts_fraud(score_col).cast("int")


def exceeds_velocity_threshold(
    count_col: str = "recent_count", policy: CounterPolicy = DEFAULT_POLICY
) -> Column:
    """Check whether the count is strictly above the velocity rule's blocking threshold."""
    return col(count_col) > policy.threshold


def decision_class(policy: CounterPolicy = DEFAULT_POLICY) -> Column:
    """Classify a scored payment's outcome. The velocity rule takes precedence over the model."""
    return (
        when(exceeds_velocity_threshold(policy=policy), "blocked_by_rule")
        .when(predicts_fraud(), "blocked_by_model")
        .otherwise("approved")
    )
