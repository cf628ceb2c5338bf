"""Approve/block decisions for scored payments, and reports on those decisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    row_number,
    struct,
    to_json,
    when,
)

from fraudlens.config import DEFAULT_POLICY, CounterPolicy
from fraudlens.functions import rules
from fraudlens.functions.clock import utc_date
from fraudlens.operators.skew import lookup_side
from fraudlens.schema import AMOUNT, FEATURES, HEADERS, LABEL

# Maps decision columns to field names in the scoring service's response.
RESPONSE_FIELD_NAMES = {
    "request": "transacao_processada",
    "alert": "alerta_fraude",
    "action": "acao_recomendada",
    "recent_count": "feature_redis",
    "reason": "motivo",
}


def decide(scored: DataFrame, policy: CounterPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``alert``, ``action`` and ``reason`` to rows with a ``score`` and a ``recent_count``.

    The count is not a model feature. When the velocity rule fires, it overrides the model and is
    reported as the reason.
    """
    exceeds_threshold = rules.exceeds_velocity_threshold(policy=policy)
    alert = exceeds_threshold | rules.predicts_fraud()
    return scored.withColumns(
        {
            "alert": alert,
            "action": when(alert, rules.BLOCKED).otherwise(rules.APPROVED),
            "reason": when(exceeds_threshold, rules.VELOCITY_REASON).otherwise(
                rules.MODEL_REASON
            ),
        }
    )


def to_decision_records(decisions: DataFrame, *extra_cols: str) -> DataFrame:
    """Project decisions to the storage schema, nesting the features in the ``request`` struct."""
    return decisions.select(
        "request_id",
        "received_at",
        *HEADERS,
        struct(*FEATURES).alias("request"),
        "model_version",
        "score",
        "alert",
        "action",
        "recent_count",
        "reason",
        *extra_cols,
    )


def to_responses(records: DataFrame) -> DataFrame:
    """Serialise decision records to the JSON ``response`` that scoring service clients expect."""
    body = struct(
        *(col(name).alias(field) for name, field in RESPONSE_FIELD_NAMES.items())
    )
    return records.select("request_id", to_json(body).alias("response"))


def outcomes_by_verdict(
    scored: DataFrame, verdicts: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate request counts and amounts by day, decision class and ground-truth verdict."""
    label = col(LABEL)
    verdict = (
        when(label == 1, "fraud").when(label == 0, "legitimate").otherwise("unknown")
    )
    return (
        scored.select(
            "txn_id",
            utc_date("received_at").alias("request_date"),
            rules.decision_class(policy).alias("decision"),
            AMOUNT,
        )
        .join(lookup_side(verdicts.select("txn_id", LABEL)), "txn_id", "left")
        .groupBy("request_date", "decision", verdict.alias("verdict"))
        .agg(count("*").alias("requests"), F.sum(AMOUNT).alias("amount"))
    )


def find_flipped_retries(
    scored: DataFrame, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find payments that were blocked on one attempt and approved on another.

    The counter resets in every window, so a blocked payer can bypass the rule by retrying.
    ``slipped_through`` is true if an approval came after the first block.
    """
    alert = col("alert")
    received_at = col("received_at")
    return (
        decide(scored.filter(isnotnull("txn_id")), policy)
        .groupBy("txn_id")
        .agg(
            count_if(alert).alias("blocked"),
            count_if(~alert).alias("approved"),
            F.min(when(alert, received_at)).alias("first_blocked_at"),
            F.max(when(~alert, received_at)).alias("last_approved_at"),
        )
        .filter((col("blocked") > 0) & (col("approved") > 0))
        .withColumn(
            "slipped_through", col("last_approved_at") > col("first_blocked_at")
        )
    )


def get_riskiest_approved(
    scored: DataFrame, top_n: int = 100, policy: CounterPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each day's ``top_n`` approved requests by score, breaking ties by larger amount.

    Spark applies the limit in every task before the shuffle, so no task receives a full day.
    """
    rank_window = Window.partitionBy("request_date").orderBy(
        F.round("score", 6).desc(), desc(AMOUNT), "request_id"
    )
    return (
        decide(scored, policy)
        .filter(~col("alert"))
        .withColumn("request_date", utc_date("received_at"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("request_date", "place", "request_id", AMOUNT, "score")
    )
