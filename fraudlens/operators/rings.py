"""Detect fraud rings: accounts connected by fraudulent payments to shared keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, min_by

from fraudlens.operators.components import (
    find_component_roots,
    replace_with_roots,
    rank,
)
from fraudlens.operators.skew import lookup_side
from fraudlens.schema import LABEL
from fraudlens.workspace import cut_lineage


def find_rings(payments: DataFrame) -> DataFrame:
    """Return one row per account with a fraudulent payment to a key, with its ring's totals.

    Each account is linked to one *hub* account per key instead of to every other payer, so the
    number of edges is linear in the number of payers.
    """
    frauds = payments.filter(
        (col(LABEL) == 1) & isnotnull("account_id") & (col("pay_key") != "")
    )
    pairs = cut_lineage(
        frauds.groupBy("account_id", "pay_key").agg(count("*").alias("payments"))
    )
    hubs = pairs.groupBy("pay_key").agg(
        min_by("account_id", rank("account_id")).alias("hub")
    )
    edges = cut_lineage(pairs.join(lookup_side(hubs), "pay_key").drop("pay_key"))

    roots = find_component_roots(
        edges.select(col("account_id").alias("a"), col("hub").alias("b"))
    )
    accounts = edges.groupBy("account_id").agg(
        count_if(col("account_id") == col("hub")).alias("keys"),
        F.sum("payments").alias("payments"),
    )
    members = replace_with_roots(
        accounts.withColumn("root", col("account_id")), "root", roots
    )
    ring_totals = members.groupBy("root").agg(
        F.min("account_id").alias("ring_id"),
        count("*").alias("ring_accounts"),
        F.sum("keys").alias("ring_keys"),
        F.sum("payments").alias("ring_payments"),
    )
    return (
        members.select("account_id", "root")
        .join(lookup_side(ring_totals), "root")
        .drop("root")
    )
